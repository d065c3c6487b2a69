-- uses: sale_lines
WITH periods AS (
    SELECT last_day(day) AS month_end, day - INTERVAL 11 MONTH AS first_day
    FROM generate_series(DATE '2023-07-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS months (day)
)
SELECT material, month_end, coalesce(sum(cml_or_qty), 0)::DECIMAL(28, 3) AS demand_qty,
    count(DISTINCT s_ord_num) AS order_count, count(DISTINCT month(doc_date))::INT AS selling_months
FROM sale_lines JOIN periods ON doc_date BETWEEN first_day AND month_end
WHERE accepted AND material IS NOT NULL
GROUP BY ALL
