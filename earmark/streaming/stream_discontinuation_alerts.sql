-- uses: current_windows, weekly_prices
WITH turns AS (
    SELECT material, week_of, bool_or(discontinued IS TRUE) AS ended,
        min(valid_from) FILTER (discontinued) AS disco_date
    FROM weekly_prices
    GROUP BY material, week_of
    QUALIFY ended AND NOT lag(ended) OVER (PARTITION BY material ORDER BY week_of)
)
SELECT order_guid, week_of, material, held_qty, disco_date, (disco_date <= start_date + 28) IS TRUE AS is_early
FROM turns JOIN current_windows USING (material)
WHERE end_date >= week_of
