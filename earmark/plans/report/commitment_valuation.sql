-- uses: valued_commitments
SELECT order_guid, material, plant, sale_level_flag, start_date, mi_qty, actual_sold_qty, standard_price, valid_from,
    sales_status, mi_cost, cogs, mi_cogs
FROM valued_commitments
