-- uses: commitment_windows, sale_lines, stream_order_line_versions
WITH current_sales AS (
    SELECT * EXCLUDE (track_code, accepted) FROM sale_lines WHERE fiscyear >= 2023
    INTERSECT
    SELECT * FROM stream_order_line_versions
)
SELECT order_guid, w.material, sold_qty, missed_qty,
    coalesce(sum(cml_or_qty) FILTER (reason_rej IS NULL), 0)::DECIMAL(28, 3) AS current_sold_qty,
    coalesce(sum(cml_or_qty) FILTER (reason_rej IS NOT NULL), 0)::DECIMAL(28, 3) AS current_missed_qty
FROM commitment_windows w LEFT JOIN current_sales s ON s.material = w.material
    AND doc_date BETWEEN start_date AND end_date
    AND w.match_key = CASE w.sale_level_flag WHEN 'SOLD_TO' THEN s.sold_to WHEN 'TRACK_CODE' THEN s.zzna_cd
        ELSE s.plant END
GROUP BY ALL
HAVING sold_qty <> current_sold_qty OR missed_qty <> current_missed_qty
