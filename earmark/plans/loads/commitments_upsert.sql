-- uses: commitment_readings
SELECT order_guid, fixed_demand_indicator, apo_product, apo_location, quantity, reason_code, reason_code_descript,
    date_from, date_to, account_number, requestor_for_fixed, fixreq_comments_note, loaded_at,
    min(loaded_at) OVER (PARTITION BY order_guid) AS first_loaded_at
FROM commitment_readings
QUALIFY is_current
