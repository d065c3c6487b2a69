-- uses: sales_at_grain, scoped_customers
WITH accounts AS (
    SELECT sold_to, min(track_code) AS current_track_code FROM scoped_customers GROUP BY ALL
)
SELECT sold_to, track_code AS booked_track_code, current_track_code,
    coalesce(sum(cml_or_qty), 0)::DECIMAL(28, 3) AS drifted_qty, count(DISTINCT s_ord_num) AS order_count,
    min(doc_date) AS first_date, max(doc_date) AS last_date
FROM sales_at_grain JOIN accounts USING (sold_to)
WHERE track_code IS DISTINCT FROM current_track_code
GROUP BY ALL
