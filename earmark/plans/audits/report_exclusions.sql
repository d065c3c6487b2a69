-- uses: commitment_readings, latest_price_snapshot
SELECT order_guid, loaded_at, apo_product, apo_location, reason_code, quantity,
    CASE
        WHEN coalesce(reason_code, 0) NOT IN (90003, 90005, 90012, 90013, 90019) THEN 'REASON'
        WHEN starts_with(plant, 'A') IS NOT TRUE THEN 'PLANT'
        WHEN start_date IS NULL THEN 'START_DATE'
        WHEN start_date < DATE '2023-01-01' THEN 'TOO_OLD'
        WHEN NOT well_formed THEN 'NOTE_SHAPE'
        WHEN account_number IS NULL AND reason_code <> 90019 THEN 'MISSING_ACCOUNT'
        WHEN price_rows = 0 THEN 'NO_PRICE'
        WHEN kept THEN 'REPORTED'
        WHEN known THEN 'DISCONTINUED_EARLY'
        ELSE 'UNKNOWN_STATUS'
    END AS outcome
FROM commitment_readings c, LATERAL (
    SELECT count(*) AS price_rows, bool_or(keeps) AS kept, bool_or(is_known) AS known
    FROM (
        SELECT valid_from > start_date + 28 OR sales_status NOT IN ('DV', 'DG') AS keeps,
            valid_from IS NOT NULL AND sales_status IS NOT NULL AS is_known
        FROM latest_price_snapshot p
        WHERE p.material = c.material
    )
)
