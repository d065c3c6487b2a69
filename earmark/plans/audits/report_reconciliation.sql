-- uses: commitment_report, commitment_error_report
WITH sightings AS (
    SELECT order_guid, 'source' AS place, NULL AS mi_cost FROM commitments
    UNION ALL SELECT order_guid, 'report', mi_cost FROM commitment_report
    UNION ALL SELECT order_guid, 'errors', NULL FROM commitment_error_report
)
SELECT order_guid,
    count(*) FILTER (place = 'source') AS source_rows,
    count(*) FILTER (place = 'report') AS report_rows,
    count(*) FILTER (place = 'errors') AS error_rows,
    if(report_rows > 0, if(error_rows > 0, 'BOTH', 'REPORT_ONLY'), if(error_rows > 0, 'ERRORS_ONLY', 'NEITHER'))
        AS placement,
    coalesce(sum(mi_cost), 0) AS reported_cost,
    coalesce(sum(mi_cost) - max(mi_cost), 0) AS surplus_cost
FROM sightings
GROUP BY order_guid
