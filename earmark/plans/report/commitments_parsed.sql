-- uses: commitment_promises
SELECT fixreq_comments_note, order_guid, fixed_demand_indicator, material, plant, mi_qty, reason_code,
    reason_description, start_date, end_date, active_year, inventory_analyst_racfid, forecast_frequency, sold_to,
    forecast_sale, requestor_racfid
FROM commitment_promises
