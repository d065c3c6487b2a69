-- uses: current_windows, sale_lines
WITH periods AS (
    SELECT order_guid,
        coalesce(sum(cml_or_qty) FILTER (doc_date BETWEEN start_date - 180 AND start_date - 1), 0)
            ::DECIMAL(28, 3) AS before_qty,
        coalesce(sum(cml_or_qty) FILTER (doc_date BETWEEN start_date AND least(end_date, DATE '2025-06-30')), 0)
            ::DECIMAL(28, 3) AS during_qty,
        (least(end_date, DATE '2025-06-30') - start_date + 1)::INT AS during_days
    FROM current_windows w LEFT JOIN sale_lines s ON s.accepted AND s.material = w.material
        AND w.match_key = CASE w.sale_level_flag WHEN 'SOLD_TO' THEN s.sold_to WHEN 'TRACK_CODE' THEN s.track_code
            ELSE s.plant END
    WHERE start_date <= DATE '2025-06-30'
    GROUP BY order_guid, start_date, end_date
), gains AS (
    SELECT *, ((during_qty * 180 - before_qty * during_days) * 1000)::HUGEINT AS gain FROM periods
)
SELECT * EXCLUDE (gain),
    (sign(gain) * ((abs(gain) + 90) // 180) * 0.001)::DECIMAL(28, 3) AS uplift_qty,
    before_qty = 0 AND during_qty > 0 AS is_new_demand
FROM gains
