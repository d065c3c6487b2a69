-- uses: commitment_promises, sale_lines
SELECT DISTINCT order_guid, s_ord_num, s_ord_item, material, sold_to
FROM commitment_promises c JOIN sale_lines s USING (material, sold_to)
WHERE accepted AND s.loaded_at BETWEEN c.loaded_at AND c.loaded_at + INTERVAL 720 HOUR
