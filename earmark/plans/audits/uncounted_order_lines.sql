-- uses: current_windows
WITH checked AS (
    SELECT *, CASE
        WHEN salesorg IS DISTINCT FROM '2900' THEN ['salesorg', salesorg]
        WHEN (doc_type IN ('ZOR', 'ZFOR', 'ZFIL', 'ZISU')) IS NOT TRUE THEN ['doc_type', doc_type]
        WHEN (ship_cond IN ('WC', 'CO', 'SH')) IS NOT TRUE THEN ['ship_cond', ship_cond]
        WHEN reason_rej NOT IN ('30', '32', '35', '65') THEN ['reason_rej', reason_rej]
        WHEN (fiscyear >= 2023) IS NOT TRUE THEN ['fiscyear', fiscyear::VARCHAR]
    END AS fault
    FROM order_lines
)
SELECT order_guid, fault[1] AS failed_column, fault[2] AS failed_value, count(*) AS line_count,
    coalesce(sum(cml_or_qty), 0)::DECIMAL(28, 3) AS uncounted_qty, max(doc_date) AS last_date
FROM current_windows w JOIN checked s ON s.material = w.material AND doc_date BETWEEN start_date AND end_date
    AND w.match_key = CASE w.sale_level_flag WHEN 'SOLD_TO' THEN s.sold_to WHEN 'TRACK_CODE' THEN s.zzna_cd
        ELSE s.plant END
WHERE fault IS NOT NULL
GROUP BY ALL
