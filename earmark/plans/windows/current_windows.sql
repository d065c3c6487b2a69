-- The windows without their sales.
-- uses: commitment_promises, scoped_customers
WITH tracked AS (
    SELECT *, (SELECT min(track_code) FROM scoped_customers a WHERE a.sold_to = c.sold_to) AS track_code
    FROM commitment_promises c
    WHERE is_current AND material IS NOT NULL AND start_date <= end_date
        AND (reason_code = 90019 OR sold_to IS NOT NULL)
)
SELECT order_guid, material, plant, sold_to, reason_code, requestor_racfid,
    if(reason_code = 90019, 'MAT_PLANT', if(track_code IS NULL, 'SOLD_TO', 'TRACK_CODE')) AS sale_level_flag,
    coalesce(track_code, sold_to, plant) AS match_key,
    start_date, end_date,
    is_active AND DATE '2025-06-30' BETWEEN start_date AND end_date AS is_open,
    greatest(mi_qty, 0)::DECIMAL(18, 3) AS held_qty,
    monthly_forecast_sale, total_expected_sale_qty
FROM tracked
