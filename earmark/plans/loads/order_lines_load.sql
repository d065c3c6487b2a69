SELECT fiscyear,
    CASE
        WHEN coalesce(trim(material, ' '), '') = '' THEN 'NO_MATERIAL'
        WHEN doc_date IS NULL OR fiscyear IS NULL THEN 'NO_DATE'
        WHEN cml_or_qty IS NULL THEN 'NO_QUANTITY'
        ELSE 'LOADED'
    END AS outcome,
    count(*) AS line_count,
    count(DISTINCT s_ord_num) AS order_count,
    coalesce(sum(cml_or_qty), 0)::DECIMAL(28, 3) AS total_qty
FROM order_lines
GROUP BY ALL
