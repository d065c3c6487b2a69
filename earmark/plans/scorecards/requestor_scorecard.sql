-- uses: commitment_report
WITH levels AS (
    SELECT *, unnest(['REQUESTOR', 'MANAGER', 'SENIOR_MANAGER']) AS org_level FROM commitment_report
)
SELECT org_level, requestor_senior_manager_racfid,
    if(org_level = 'SENIOR_MANAGER', NULL, requestor_manager_racfid) AS requestor_manager_racfid,
    if(org_level = 'REQUESTOR', requestor_racfid, NULL) AS requestor_racfid,
    count(DISTINCT order_guid) AS commitment_count,
    count(*) FILTER (performance_rank <> 'GRACE PERIOD') AS judged_rows,
    count(*) FILTER (performance_rank IN ('PERFORMING', 'OVERPERFORMING')) AS kept_rows,
    count(*) FILTER (performance_rank = 'ZERO SALES') AS zero_sales_rows,
    kept_rows / nullif(judged_rows, 0) AS kept_share,
    coalesce(sum(mi_cost), 0) AS mi_cost,
    coalesce(sum(mi_cogs), 0) AS mi_cogs
FROM levels
GROUP BY 1, 2, 3, 4
