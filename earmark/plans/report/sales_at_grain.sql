-- uses: sale_lines
SELECT material, plant, track_code, sold_to, doc_date, s_ord_num, sum(cml_or_qty)::DECIMAL(28, 3) AS cml_or_qty,
    reason_rej
FROM sale_lines
WHERE fiscyear >= 2023
GROUP BY ALL
