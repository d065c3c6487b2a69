-- uses: commitment_report, commitment_error_report
WITH addressed AS (
    SELECT *, unnest(['ANALYST', 'REQUESTOR', 'SELLER', 'SELLER_MANAGER']) AS role,
        translate(
            trim(unnest([inventory_analyst_email, requestor_email, seller_email, seller_manager_email]), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS recipient_email
    FROM commitment_report
    WHERE fixed_demand_indicator = 'Active'
), entries AS (
    SELECT recipient_email, order_guid, list(role) AS roles, coalesce(max(mi_cost - mi_cogs), 0) AS unsold,
        bool_or(performance_rank IN ('ZERO SALES', 'UNDERPERFORMING')) AS is_slow
    FROM addressed
    WHERE recipient_email <> ''
    GROUP BY recipient_email, order_guid
)
SELECT recipient_email, list_sort(list_distinct(flatten(list(roles)))) AS roles, count(*) AS commitment_count,
    count(*) FILTER (is_slow) AS slow_count,
    count(*) FILTER (order_guid IN (SELECT order_guid FROM commitment_error_report)) AS error_count,
    sum(unsold)::DECIMAL(38, 2) AS unsold_cost, list(order_guid ORDER BY unsold DESC, order_guid) AS order_guids
FROM entries
GROUP BY recipient_email
