-- uses: valued_commitments, material_stocking_status
SELECT DATE '2025-06-30' AS report_date,
    v.* EXCLUDE (
        commit_sold_percent, performance_rank, standard_price, valid_from, sales_status, mi_cost, cogs, mi_cogs
    ),
    item_description, item_description_fr, mi_cost, cogs, mi_cogs, commit_sold_percent, purchase_group,
    if(network_month_supply = 999999, 'EXCESS', 'HEALTHY') AS excess_indicator,
    stocking_status, block_status, performance_rank
FROM valued_commitments v LEFT JOIN material_stocking_status i ON i.material = v.material
