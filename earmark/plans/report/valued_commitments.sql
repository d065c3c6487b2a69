-- Ranked commitments with each price row that keeps them, and their value at that price.
-- uses: ranked_commitments, latest_price_snapshot
SELECT *,
    round(mi_qty * standard_price, 2)::DECIMAL(38, 2) AS mi_cost,
    round(actual_sold_qty * standard_price, 2)::DECIMAL(38, 2) AS cogs,
    round(least(mi_qty, actual_sold_qty) * standard_price, 2)::DECIMAL(38, 2) AS mi_cogs
FROM ranked_commitments JOIN latest_price_snapshot USING (material)
WHERE valid_from > start_date + 28 OR sales_status NOT IN ('DV', 'DG')
