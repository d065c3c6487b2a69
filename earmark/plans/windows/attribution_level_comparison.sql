-- uses: current_windows, numbered_sales
SELECT order_guid, sale_level_flag,
    coalesce(sum(sold), 0)::DECIMAL(28, 3) AS material_qty,
    coalesce(sum(sold) FILTER (s.plant = w.plant), 0)::DECIMAL(28, 3) AS plant_qty,
    if(sale_level_flag = 'TRACK_CODE', coalesce(sum(sold) FILTER (s.track_code = w.match_key), 0), NULL)
        ::DECIMAL(28, 3) AS track_qty,
    if(w.sold_to IS NULL, NULL, coalesce(sum(sold) FILTER (s.sold_to = w.sold_to), 0))::DECIMAL(28, 3) AS account_qty
FROM current_windows w
LEFT JOIN numbered_sales s ON s.material = w.material AND doc_date BETWEEN start_date AND end_date
GROUP BY order_guid, sale_level_flag, w.sold_to
