-- Attributed sales with the ordered share of the promise and the rank.
-- uses: attributed_sales, commitment_promises
WITH lengths AS (
    SELECT DISTINCT start_date, end_date, length_steps FROM commitment_promises
), shares AS (
    SELECT *,
        ((actual_sold_qty + missed_sale_qty) * 1000)::HUGEINT AS demand,
        nullif(total_expected_sale_qty::HUGEINT * 10, 0) AS expected,
        coalesce(sign(demand) * sign(expected) * ((2 * abs(demand) + abs(expected)) // (2 * abs(expected))), 0) AS pct,
        least(70, if(length_steps = 0, 0, ceil(3100 * months_active / length_steps))) AS target_pct
    FROM attributed_sales LEFT JOIN lengths USING (start_date, end_date)
)
SELECT * EXCLUDE (length_steps, demand, expected, pct, target_pct),
    (pct::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2) AS commit_sold_percent,
    CASE
        WHEN months_active IS NULL THEN NULL
        WHEN months_active <= 2 THEN 'GRACE PERIOD'
        WHEN demand = 0 THEN 'ZERO SALES'
        WHEN pct > 140 THEN 'OVERPERFORMING'
        WHEN pct >= target_pct THEN 'PERFORMING'
        WHEN pct >= 0 THEN 'UNDERPERFORMING'
    END AS performance_rank
FROM shares
