-- uses: current_windows
SELECT a.order_guid AS order_guid_a, b.order_guid AS order_guid_b, material, sale_level_flag, match_key,
    greatest(a.start_date, b.start_date) AS overlap_start,
    least(a.end_date, b.end_date) AS overlap_end,
    (overlap_end - overlap_start + 1)::INT AS overlap_days,
    least(a.held_qty, b.held_qty) AS doubled_qty,
    a.plant = b.plant AS same_plant
FROM current_windows a JOIN current_windows b USING (material, sale_level_flag, match_key)
WHERE a.order_guid < b.order_guid AND a.start_date <= b.end_date AND b.start_date <= a.end_date
