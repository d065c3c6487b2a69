-- uses: current_windows, window_matches
SELECT w.*,
    coalesce(sum(sold), 0)::DECIMAL(28, 3) AS sold_qty,
    coalesce(sum(missed), 0)::DECIMAL(28, 3) AS missed_qty,
    count(DISTINCT s_ord_num) AS order_count
FROM current_windows w LEFT JOIN window_matches USING (order_guid)
GROUP BY ALL
