-- uses: commitment_readings, weekly_prices
WITH candidates AS (
    SELECT *, reason_code IN (90003, 90005, 90012, 90013) AS needs_account
    FROM commitment_readings
    WHERE well_formed AND start_date >= DATE '2023-01-01' AND starts_with(plant, 'A')
), findings AS (
    SELECT *, if(account_number IS NULL, 'MISSING ACCOUNT NUMBER', 'INVALID ACCOUNT NUMBER') AS error
    FROM candidates c
    WHERE needs_account AND (
        SELECT bool_and(customername IS NOT NULL) FROM customer_master m WHERE m.customer = c.account_number
    ) IS NOT TRUE
    UNION ALL BY NAME
    SELECT c.*, 'DISCONTINUED EARLY' AS error, valid_from AS disco_date
    FROM candidates c JOIN weekly_prices USING (material)
    WHERE (needs_account OR reason_code IN (90014, 90019)) AND is_newest AND discontinued
        AND valid_from <= start_date + 28
)
SELECT DISTINCT DATE '2025-06-30' AS report_date, error, fixed_demand_indicator, material, plant, order_guid,
    account_number, reason_code, reason_code_descript, quantity, start_date, end_date, disco_date, requestor_for_fixed,
    fixreq_comments_note, NULL::VARCHAR AS customer_name
FROM findings
