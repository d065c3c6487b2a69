-- uses: commitment_report
WITH flagged AS (
    SELECT *, mi_cost - mi_cogs AS unsold, (performance_rank IN ('ZERO SALES', 'UNDERPERFORMING')) IS TRUE AS slow,
        (block_status = 'BLOCKED') IS TRUE AS blocked, excess_indicator = 'EXCESS' AS excess
    FROM commitment_report
    WHERE fixed_demand_indicator = 'Active' AND inventory_analyst_racfid IS NOT NULL
)
SELECT inventory_analyst_racfid, order_guid,
    (row_number() OVER (PARTITION BY inventory_analyst_racfid ORDER BY max(unsold) DESC, order_guid))::INT
        AS review_position,
    max(unsold) AS unsold_cost, bool_or(slow) AS is_slow, bool_or(blocked) AS is_blocked, bool_or(excess) AS is_excess
FROM flagged
WHERE unsold > 0 AND (slow OR blocked OR excess)
GROUP BY inventory_analyst_racfid, order_guid
QUALIFY review_position <= 10
