-- uses: current_windows, sale_lines
WITH moments AS (
    SELECT order_guid, w.material, held_qty, loaded_at,
        sum(cml_or_qty) OVER (PARTITION BY order_guid ORDER BY loaded_at) AS running_qty
    FROM current_windows w JOIN sale_lines s ON s.material = w.material AND doc_date BETWEEN start_date AND end_date
        AND w.match_key = CASE w.sale_level_flag WHEN 'SOLD_TO' THEN s.sold_to WHEN 'TRACK_CODE' THEN s.track_code
            ELSE s.plant END
    WHERE accepted AND fiscyear >= 2023 AND held_qty > 0
)
SELECT order_guid, material, held_qty, min(loaded_at) AS alerted_at,
    arg_min(running_qty, loaded_at)::DECIMAL(28, 3) AS qty_at_alert
FROM moments
WHERE running_qty >= held_qty
GROUP BY ALL
