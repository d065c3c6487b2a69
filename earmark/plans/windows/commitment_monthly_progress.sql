-- uses: current_windows, window_matches
WITH months AS (
    SELECT *,
        unnest(generate_series(date_trunc('month', start_date), least(end_date, DATE '2025-06-30'), INTERVAL 1 MONTH))
            ::DATE AS month_start
    FROM current_windows
), cut AS (
    SELECT order_guid, month_start,
        least(last_day(month_start), end_date, DATE '2025-06-30') AS cut_off,
        monthly_forecast_sale::HUGEINT * (31 * date_diff('month', start_date, cut_off) + if(
            start_date = last_day(start_date) AND cut_off = last_day(cut_off), 0, day(cut_off) - day(start_date)
        )) AS expected_steps
    FROM months
), totals AS (
    SELECT c.*, coalesce(sum(sold), 0)::DECIMAL(28, 3) AS sold_qty,
        coalesce(sum(missed), 0)::DECIMAL(28, 3) AS missed_qty
    FROM cut c LEFT JOIN window_matches m ON m.order_guid = c.order_guid AND doc_date BETWEEN month_start AND cut_off
    GROUP BY ALL
)
SELECT order_guid, month_start, sold_qty, missed_qty,
    (sum(sold_qty) OVER (PARTITION BY order_guid ORDER BY month_start))::DECIMAL(28, 3) AS cumulative_sold_qty,
    (sign(expected_steps) * ((abs(expected_steps) + 15) // 31))::DECIMAL(38, 0) AS cumulative_expected_qty
FROM totals
