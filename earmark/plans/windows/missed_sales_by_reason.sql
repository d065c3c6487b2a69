-- uses: numbered_sales, window_matches
WITH missed_sales AS (
    SELECT *, (SELECT list(order_guid) FROM window_matches m WHERE m.sale_no = s.sale_no) AS guids
    FROM numbered_sales s
    WHERE NOT accepted AND doc_date IS NOT NULL
)
SELECT plant, date_trunc('month', doc_date)::DATE AS month_start, reason_rej,
    sum(missed)::DECIMAL(28, 3) AS missed_qty,
    sum(if(guids IS NULL, 0, missed))::DECIMAL(28, 3) AS committed_missed_qty,
    count(DISTINCT s_ord_num) FILTER (guids IS NOT NULL) AS committed_orders,
    len(list_distinct(flatten(list(coalesce(guids, []))))) AS commitment_count
FROM missed_sales
GROUP BY ALL
