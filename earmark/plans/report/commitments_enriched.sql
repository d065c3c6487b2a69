-- uses: matched_commitments, staff_roles, account_sellers, plant_stock, months_of_supply
SELECT c.* EXCLUDE (track_code, track_code_name, sale_level_flag, match_key),
    p.plant_type, p.geo_region AS plant_province,
    a.inventory_analyst_name, a.inventory_analyst_email,
    r.* EXCLUDE (username, inventory_analyst_name, inventory_analyst_email)
        REPLACE (coalesce(r.requestor_name, 'EX-EMPLOYEE') AS requestor_name),
    s.* EXCLUDE (account),
    c.track_code, c.track_code_name, c.sale_level_flag,
    coalesce(b.available, 0)::DECIMAL(28, 3) AS plant_atp,
    coalesce(m.r12_demand_qty, 0) AS r12_demand_qty,
    coalesce(m.r12_invoice_count, 0) AS r12_invoice_count,
    coalesce(m.network_atp, 0) AS network_atp,
    coalesce(m.network_month_supply, 0) AS network_month_supply
FROM matched_commitments c
LEFT JOIN plant_stock b ON b.material = c.material AND b.plant = c.plant
LEFT JOIN plants p ON p.plant = c.plant
LEFT JOIN staff_roles a ON a.username = c.inventory_analyst_racfid
LEFT JOIN staff_roles r ON r.username = c.requestor_racfid
LEFT JOIN months_of_supply m ON m.material = c.material
LEFT JOIN account_sellers s ON s.account = c.sold_to
