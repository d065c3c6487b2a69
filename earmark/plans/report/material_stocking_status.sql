WITH routes (bod_code, ordinary, customer_specific) AS (
    VALUES ('ED', 'CENTRAL ED', 'CSI ED'),
        ('RH', 'CENTRAL RH', 'CSI RH'),
        ('CR', 'REGIONAL STOCKED', 'CSI REGIONAL STOCKED'),
        ('SI', 'THIRD PARTY', 'CSI THIRD PARTY'),
        ('C4', 'PROCURE TO ORDER', 'CSI PROCURE TO ORDER')
)
SELECT material, item_description, french_description AS item_description_fr, ag_purchasing_group AS purchase_group,
    coalesce(
        MAP {'D': 'DISCONTINUED', 'W': 'WHILE STOCK LAST'}[ag_dchain_spec_status[1]],
        if(ag_dchain_spec_status = 'CS' OR product_category_manager_code = 'C11', customer_specific, ordinary),
        ag_dchain_spec_status
    ) AS stocking_status,
    if(ag_purchasing_group IN ('C44', 'C81', 'C82', 'C83', 'C84', 'C97', 'C99'), 'BLOCKED', NULL) AS block_status
FROM item_master LEFT JOIN routes USING (bod_code)
