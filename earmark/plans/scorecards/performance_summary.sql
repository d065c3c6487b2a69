-- uses: commitment_report
WITH ranked AS (
    SELECT *, sale_level_flag AS level_name, coalesce(performance_rank, 'UNRANKED') AS rank_name FROM commitment_report
)
SELECT coalesce(level_name, 'ALL') AS sale_level_flag, coalesce(rank_name, 'ALL') AS performance_rank,
    count(*) AS row_count,
    count(DISTINCT order_guid) AS commitment_count,
    coalesce(sum(mi_qty), 0)::DECIMAL(28, 3) AS mi_qty,
    sum(actual_sold_qty)::DECIMAL(28, 3) AS actual_sold_qty,
    sum(missed_sale_qty)::DECIMAL(28, 3) AS missed_sale_qty,
    coalesce(sum(mi_cost), 0) AS mi_cost,
    coalesce(sum(cogs), 0) AS cogs,
    coalesce(sum(mi_cogs), 0) AS mi_cogs,
    coalesce(sum(mi_cogs), 0) / nullif(sum(mi_cost), 0) AS recovered_share
FROM ranked
GROUP BY CUBE (level_name, rank_name)
HAVING row_count > 0
