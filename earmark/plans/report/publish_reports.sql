-- uses: commitment_report, commitment_error_report
WITH published AS (
    SELECT 'commitment_report' AS report_name, coalesce(performance_rank, 'UNRANKED') AS category, report_date,
        order_guid, mi_qty AS quantity
    FROM commitment_report
    UNION ALL
    SELECT 'commitment_error_report', error, report_date, order_guid, quantity FROM commitment_error_report
)
SELECT report_name, category, report_date, count(*) AS row_count, count(DISTINCT order_guid) AS commitment_count,
    coalesce(sum(quantity), 0)::DECIMAL(28, 3) AS total_qty
FROM published
GROUP BY ALL
