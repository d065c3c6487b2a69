-- uses: sale_lines
WITH dated AS (
    SELECT *, make_timestamp(epoch_us(loaded_at))::DATE > doc_date + 14 AS late
    FROM sale_lines
    WHERE doc_date IS NOT NULL
)
SELECT plant, doc_date,
    count(*) FILTER (NOT late) AS line_count,
    coalesce(sum(cml_or_qty) FILTER (NOT late AND accepted), 0)::DECIMAL(28, 3) AS sold_qty,
    coalesce(sum(cml_or_qty) FILTER (NOT late AND NOT accepted), 0)::DECIMAL(28, 3) AS missed_qty,
    count(*) FILTER (late) AS late_count
FROM dated
GROUP BY ALL
