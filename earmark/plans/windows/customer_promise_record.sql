-- uses: commitment_windows
WITH outcomes AS (
    SELECT *, sold_qty + missed_qty AS demand, demand < 0.7 * total_expected_sale_qty AS failed
    FROM commitment_windows
    WHERE sale_level_flag <> 'MAT_PLANT' AND end_date < DATE '2025-06-30' AND total_expected_sale_qty > 0
)
SELECT sale_level_flag, match_key,
    count(*) AS commitment_count,
    count(*) FILTER (failed) AS failed_count,
    sum(total_expected_sale_qty) AS promised_qty,
    sum(demand)::DECIMAL(28, 3) AS demand_qty,
    median(demand::DOUBLE / total_expected_sale_qty::DOUBLE) AS median_ratio,
    length(list_max(string_split(string_agg(if(failed, 'x', ' '), '' ORDER BY end_date, order_guid), ' ')))
        AS longest_failed_run
FROM outcomes
GROUP BY ALL
