-- uses: commitments_enriched, sales_at_grain
WITH merged AS (
    SELECT *, count(*) AS copies FROM commitments_enriched GROUP BY ALL
)
SELECT c.* EXCLUDE (copies),
    (copies * coalesce(sold, 0))::DECIMAL(28, 3) AS actual_sold_qty,
    orders AS invoice_count,
    (copies * coalesce(missed, 0))::DECIMAL(28, 3) AS missed_sale_qty
FROM merged c, LATERAL (
    SELECT sum(cml_or_qty) FILTER (reason_rej IS NULL) AS sold,
        sum(cml_or_qty) FILTER (reason_rej IS NOT NULL) AS missed,
        count(DISTINCT s_ord_num) AS orders
    FROM sales_at_grain s
    WHERE s.material = c.material AND s.doc_date >= c.start_date AND s.doc_date <= c.end_date
        AND CASE c.sale_level_flag
            WHEN 'SOLD_TO' THEN s.sold_to = c.sold_to
            WHEN 'TRACK_CODE' THEN s.track_code = c.track_code
            ELSE s.plant = c.plant END
)
