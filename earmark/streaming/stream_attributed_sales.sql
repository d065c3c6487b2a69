-- uses: window_matches
SELECT order_guid, sum(sold)::DECIMAL(28, 3) AS sold_qty, sum(missed)::DECIMAL(28, 3) AS missed_qty,
    count(DISTINCT s_ord_num) AS order_count, max(doc_date) AS last_sale_date
FROM window_matches
GROUP BY ALL
