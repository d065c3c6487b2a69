-- The commitments in scope with their expectations. Spans are counted in 31sts of a month.
-- uses: commitment_readings
WITH spans AS (
    SELECT *,
        fixed_demand_indicator IS NOT DISTINCT FROM 'Active' AS is_active,
        coalesce(MAP {6: 6, 12: 12, 26: 6, 52: 12, 255: 9}[TRY_CAST(forecast_frequency AS INT)], 0) AS period,
        forecast_sale::HUGEINT AS promised,
        list_transform(
            [[start_date, end_date], [start_date, DATE '2025-06-30'], [DATE '2025-06-30', end_date]],
            lambda p: 31 * (12 * (year(p[2]) - year(p[1])) + month(p[2]) - month(p[1]))
                + if(p[1] = last_day(p[1]) AND p[2] = last_day(p[2]), 0, day(p[2]) - day(p[1]))
        ) AS steps
    FROM commitment_readings
    WHERE well_formed AND start_date >= DATE '2023-01-01' AND starts_with(plant, 'A')
        AND reason_code IN (90003, 90005, 90012, 90013, 90019)
), monthly AS (
    SELECT *, sign(promised) * if(period = 0, 0, (2 * abs(promised) + period) // (2 * period)) AS per_month FROM spans
)
SELECT *,
    quantity AS mi_qty,
    reason_code_descript AS reason_description,
    requestor_for_fixed AS inventory_analyst_racfid,
    year(start_date)::INT AS active_year,
    if(reason_code = 90019, NULL, account_number) AS sold_to,
    period::INT AS forecast_frequency_month,
    steps[1] AS length_steps,
    round(steps[if(is_active, 2, 1)] / 31)::INT AS months_active,
    if(is_active, round(steps[3] / 31), 0)::INT AS months_remain,
    per_month::DECIMAL(38, 0) AS monthly_forecast_sale,
    (sign(per_month * steps[1]) * ((abs(per_month * steps[1]) + 15) // 31))::DECIMAL(38, 0) AS total_expected_sale_qty,
    (per_month * months_active)::DECIMAL(38, 0) AS current_expected_sale_qty
FROM monthly
