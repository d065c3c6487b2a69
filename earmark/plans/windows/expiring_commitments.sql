-- uses: current_windows, window_matches
WITH expiring AS (
    SELECT *, (end_date - DATE '2025-06-30')::INT AS days_left, DATE '2025-06-30' - start_date + 1 AS days_gone, (
        SELECT coalesce(sum(sold), 0) FROM window_matches m
        WHERE m.order_guid = w.order_guid AND doc_date <= DATE '2025-06-30'
    )::DECIMAL(28, 3) AS sold
    FROM current_windows w
    WHERE is_open AND end_date <= DATE '2025-06-30' + 60
)
SELECT order_guid, material, plant, end_date, days_left, held_qty, sold AS sold_to_date_qty,
    (((greatest(0, (held_qty - sold) * days_gone - sold * days_left) * 2000)::HUGEINT + days_gone) // (2 * days_gone)
        * 0.001)::DECIMAL(28, 3) AS projected_left_qty,
    EXISTS (
        FROM current_windows n
        WHERE n.material = e.material AND n.sale_level_flag = e.sale_level_flag AND n.match_key = e.match_key
            AND e.end_date + 1 BETWEEN n.start_date AND n.end_date
    ) AS has_successor
FROM expiring e
