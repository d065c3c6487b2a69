-- uses: commitment_readings, weekly_prices
WITH runs AS (
    SELECT run_date, (SELECT max(week_of) FROM material_weeks WHERE week_of <= run_date) AS week_of
    FROM unnest([DATE '2024-12-31', DATE '2025-03-31', DATE '2025-06-30']) AS dates (run_date)
), seen AS (
    SELECT *, reason_code IN (90003, 90005, 90012, 90013) AS needs_account
    FROM commitment_readings JOIN runs ON epoch_us(loaded_at) < epoch_us(run_date + 1)
    QUALIFY version_age = min(version_age) OVER (PARTITION BY run_date, order_guid)
        AND well_formed AND starts_with(plant, 'A') AND year(start_date) >= year(run_date) - 2
), findings AS (
    SELECT run_date, order_guid, if(account_number IS NULL, 'MISSING ACCOUNT NUMBER', 'INVALID ACCOUNT NUMBER') AS error
    FROM seen c
    WHERE needs_account AND (
        SELECT bool_and(customername IS NOT NULL) FROM customer_master m WHERE m.customer = c.account_number
    ) IS NOT TRUE
    UNION
    SELECT run_date, order_guid, 'DISCONTINUED EARLY'
    FROM seen JOIN weekly_prices USING (material, week_of)
    WHERE (needs_account OR reason_code IN (90014, 90019)) AND discontinued AND valid_from <= start_date + 28
)
SELECT order_guid, error, min(run_date) AS first_seen, max(run_date) AS last_seen, count(*)::INT AS runs_seen,
    if(last_seen = DATE '2025-06-30', 'OPEN', 'CLOSED') AS status
FROM findings
GROUP BY order_guid, error
