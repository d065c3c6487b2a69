-- uses: numbered_sales, window_matches
WITH purchases AS (
    SELECT *, sale_no IN (SELECT sale_no FROM window_matches) AS covered,
        sum(cml_or_qty) OVER (PARTITION BY material, sold_to, plant) AS plant_qty
    FROM numbered_sales
    WHERE material IS NOT NULL AND sold_to IS NOT NULL AND cml_or_qty > 0
        AND doc_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
)
SELECT material, sold_to,
    count(DISTINCT month(doc_date))::INT AS buying_months,
    count(DISTINCT s_ord_num) AS order_count,
    sum(sold)::DECIMAL(28, 3) AS sold_qty,
    sum(missed)::DECIMAL(28, 3) AS missed_qty,
    first(plant ORDER BY plant_qty DESC, plant) FILTER (plant IS NOT NULL) AS main_plant
FROM purchases
GROUP BY material, sold_to
HAVING buying_months >= 4 AND NOT bool_or(covered)
