WITH arrivals AS (
    SELECT *, date_trunc('month', doc_date)::DATE AS month_start, make_timestamp(epoch_us(loaded_at))::DATE AS arrival,
        row_number() OVER (
            PARTITION BY month_start, s_ord_num, s_ord_item ORDER BY cml_or_qty DESC NULLS LAST
        ) AS delivery
    FROM order_lines
    WHERE doc_date IS NOT NULL
)
SELECT month_start,
    count(*) AS row_count,
    count(*) FILTER (delivery = 1) AS line_count,
    list_sort(list(arrival - doc_date))[(95 * count(*) + 99) // 100]::INT AS p95_lag_days,
    max(arrival - doc_date)::INT AS max_lag_days,
    count(*) FILTER (arrival > last_day(doc_date)) AS after_close_rows,
    coalesce(sum(cml_or_qty) FILTER (arrival > last_day(doc_date)), 0)::DECIMAL(28, 3) AS after_close_qty,
    coalesce(sum(cml_or_qty) FILTER (delivery > 1), 0)::DECIMAL(28, 3) AS redelivered_qty
FROM arrivals
GROUP BY month_start
