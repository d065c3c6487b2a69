-- uses: sale_lines
SELECT material, sum(cml_or_qty)::DECIMAL(28, 3) AS r12_demand_qty, count(DISTINCT s_ord_num) AS r12_invoice_count
FROM sale_lines
WHERE accepted AND doc_date >= DATE '2024-06-30'
GROUP BY material
