-- uses: commitment_readings, commitment_promises, scoped_customers, sale_lines, commitment_windows
WITH versions AS (
    SELECT order_guid, min(version_age) AS version_age
    FROM commitment_readings
    WHERE loaded_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
    GROUP BY ALL
), tracked AS (
    SELECT *, (SELECT min(track_code) FROM scoped_customers a WHERE a.sold_to = c.sold_to) AS track_code
    FROM commitment_promises c SEMI JOIN versions USING (order_guid, version_age)
    WHERE material IS NOT NULL AND start_date <= end_date AND (reason_code = 90019 OR sold_to IS NOT NULL)
), earlier AS (
    SELECT order_guid, w.material, w.plant, w.sold_to, reason_code, requestor_racfid,
        if(reason_code = 90019, 'MAT_PLANT', if(w.track_code IS NULL, 'SOLD_TO', 'TRACK_CODE')) AS sale_level_flag,
        coalesce(w.track_code, w.sold_to, w.plant) AS match_key,
        start_date, end_date, is_active AND DATE '2025-06-30' BETWEEN start_date AND end_date AS is_open,
        greatest(mi_qty, 0) AS held_qty, monthly_forecast_sale, total_expected_sale_qty,
        coalesce(sum(cml_or_qty) FILTER (accepted), 0)::DECIMAL(28, 3) AS sold_qty,
        coalesce(sum(cml_or_qty) FILTER (NOT accepted), 0) AS missed_qty,
        count(DISTINCT s_ord_num) AS order_count
    FROM tracked w LEFT JOIN (
        FROM sale_lines WHERE fiscyear >= 2023 AND loaded_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
    ) s ON s.material = w.material AND doc_date BETWEEN start_date AND end_date
        AND CASE WHEN reason_code = 90019 THEN s.plant = w.plant WHEN w.track_code IS NULL THEN s.sold_to = w.sold_to
            ELSE s.track_code = w.track_code END
    GROUP BY ALL
), unchanged AS (
    FROM earlier INTERSECT FROM commitment_windows
)
SELECT order_guid,
    CASE
        WHEN earlier.material IS NULL THEN 'INSERTED'
        WHEN later.material IS NULL THEN 'DELETED'
        WHEN order_guid IN (SELECT order_guid FROM unchanged) THEN 'UNCHANGED'
        ELSE 'UPDATED'
    END AS change_type,
    earlier.sold_qty AS old_sold_qty, later.sold_qty, later.missed_qty, later.order_count
FROM earlier FULL JOIN commitment_windows later USING (order_guid)
