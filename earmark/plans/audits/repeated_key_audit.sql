WITH keyed (source_table, key_value, key_plant, whole_row) AS (
    SELECT 'commitments', order_guid, '', t::VARCHAR FROM commitments t
    UNION ALL SELECT 'stock_balances', material_no, plant_no, t::VARCHAR FROM stock_balances t
    UNION ALL SELECT 'material_weeks', material, '', t::VARCHAR FROM material_weeks t
        WHERE sales_org = '2900' AND week_of = (SELECT max(week_of) FROM material_weeks)
    UNION ALL SELECT 'item_master', material, '', t::VARCHAR FROM item_master t
    UNION ALL SELECT 'customer_accounts', t.customer, '', t::VARCHAR FROM customer_accounts t WHERE salesorg = 'CAN'
    UNION ALL SELECT 'customer_master', t.customer, '', t::VARCHAR FROM customer_master t
    UNION ALL SELECT 'seller_alignment', account, '', t::VARCHAR FROM seller_alignment t
        WHERE starts_with(csg_desc, 'AM')
    UNION ALL SELECT 'employees', username, '', t::VARCHAR FROM employees t
    UNION ALL SELECT 'plants', plant, '', t::VARCHAR FROM plants t
)
SELECT source_table, key_value, key_plant, count(*) AS row_count, count(DISTINCT whole_row) AS variant_count
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
