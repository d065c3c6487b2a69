-- Sales with a number of their own and their quantity split into sold and missed.
-- uses: sales_at_grain
SELECT *, row_number() OVER () AS sale_no, reason_rej IS NULL AS accepted,
    if(accepted, coalesce(cml_or_qty, 0), 0) AS sold, if(accepted, 0, coalesce(cml_or_qty, 0)) AS missed
FROM sales_at_grain
