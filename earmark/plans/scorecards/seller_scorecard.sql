-- uses: commitment_report
WITH years AS (
    SELECT seller_manager_racfid, seller_racfid, active_year,
        count(DISTINCT order_guid) AS commitment_count,
        count(DISTINCT sold_to) AS account_count,
        coalesce(sum(mi_cost), 0) AS mi_cost,
        coalesce(sum(mi_cost - mi_cogs), 0) AS unsold_cost
    FROM commitment_report
    WHERE seller_racfid IS NOT NULL
    GROUP BY ALL
)
SELECT y.*, p.unsold_cost AS prior_unsold_cost,
    (rank() OVER (PARTITION BY y.seller_manager_racfid, y.active_year ORDER BY y.unsold_cost DESC))::INT AS team_rank
FROM years y LEFT JOIN years p ON p.seller_manager_racfid IS NOT DISTINCT FROM y.seller_manager_racfid
    AND p.seller_racfid = y.seller_racfid AND p.active_year = y.active_year - 1
