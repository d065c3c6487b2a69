-- uses: commitment_report
WITH costs AS (
    SELECT plant_province, plant, stocking_status,
        count(DISTINCT order_guid) AS commitment_count,
        count(DISTINCT material) AS material_count,
        coalesce(sum(mi_cost), 0) AS active_cost,
        coalesce(sum(mi_cost) FILTER (excess_indicator = 'EXCESS'), 0) AS excess_cost,
        coalesce(sum(mi_cost) FILTER (block_status = 'BLOCKED'), 0) AS blocked_cost,
        coalesce(sum(mi_cost) FILTER (requestor_name = 'EX-EMPLOYEE'), 0) AS ownerless_cost,
        coalesce(sum(mi_cost) FILTER (end_date < DATE '2025-06-30'), 0) AS overdue_cost
    FROM commitment_report
    WHERE fixed_demand_indicator = 'Active'
    GROUP BY ALL
)
SELECT *, active_cost / nullif(sum(active_cost) OVER (PARTITION BY plant_province), 0) AS province_share FROM costs
