-- uses: commitment_promises
SELECT fixreq_comments_note, order_guid, fixed_demand_indicator, material, plant, mi_qty, reason_code,
    reason_description, start_date, end_date, active_year, inventory_analyst_racfid, forecast_frequency,
    forecast_frequency_month, months_active, months_remain, sold_to, forecast_sale, monthly_forecast_sale,
    total_expected_sale_qty, current_expected_sale_qty, requestor_racfid
FROM commitment_promises
