WITH links (child_column, master) AS (
    VALUES ('commitments.apo_product', 'items'), ('order_lines.material', 'items'),
        ('commitments.apo_location', 'plants'), ('order_lines.plant', 'plants'),
        ('commitments.account_number', 'customers'), ('order_lines.sold_to', 'customers'),
        ('customer_accounts.customer', 'customers'), ('commitments.requestor_for_fixed', 'staff')
), children (child_column, child) AS (
    SELECT 'commitments.apo_product', apo_product FROM commitments
    UNION ALL SELECT 'commitments.apo_location', apo_location FROM commitments
    UNION ALL SELECT 'commitments.account_number', account_number FROM commitments
    UNION ALL SELECT 'commitments.requestor_for_fixed', requestor_for_fixed FROM commitments
    UNION ALL SELECT 'order_lines.material', material FROM order_lines
    UNION ALL SELECT 'order_lines.plant', plant FROM order_lines
    UNION ALL SELECT 'order_lines.sold_to', sold_to FROM order_lines
    UNION ALL SELECT 'customer_accounts.customer', customer FROM customer_accounts
), parents (master, parent) AS (
    SELECT 'items', material FROM item_master
    UNION SELECT 'plants', plant FROM plants
    UNION SELECT 'customers', customer FROM customer_master
    UNION SELECT 'staff', username FROM employees
), checked AS (
    SELECT child_column, child,
        child IS NOT NULL AND NOT EXISTS (FROM parents p WHERE p.master = l.master AND parent = child) AS orphan,
        EXISTS (
            FROM parents p
            WHERE p.master = l.master
                AND translate(trim(parent, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                    = translate(trim(child, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        ) AS repairable
    FROM children JOIN links l USING (child_column)
)
SELECT child_column,
    count(orphan) AS row_count,
    count(orphan) - count(child) AS null_rows,
    count(*) FILTER (orphan) AS orphan_rows,
    count(DISTINCT child) FILTER (orphan) AS orphan_keys,
    count(*) FILTER (orphan AND repairable) AS repairable_rows
FROM links LEFT JOIN checked USING (child_column)
GROUP BY ALL
