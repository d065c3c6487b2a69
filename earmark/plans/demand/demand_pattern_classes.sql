-- uses: sale_lines
WITH sold AS (
    SELECT material, date_diff('month', DATE '2023-07-01', doc_date) AS month_no,
        (sum(cml_or_qty) * 1000)::HUGEINT AS units
    FROM sale_lines
    WHERE accepted AND material IS NOT NULL AND cml_or_qty > 0 AND month_no BETWEEN 0 AND 23
    GROUP BY ALL
), grid AS (
    SELECT material, unnest(range(24)) AS month_no FROM (SELECT DISTINCT material FROM sold)
), measures AS (
    SELECT material, count(units)::INT AS demand_months, var_pop(units) / avg(units) ** 2 AS variation,
        100 * count(units) * sum(units * units) < 149 * sum(units) * sum(units) AS steady,
        regr_slope(coalesce(units, 0) / 1000, month_no) AS slope
    FROM grid LEFT JOIN sold USING (material, month_no)
    GROUP BY material
)
SELECT material, demand_months, 24 / demand_months AS mean_interval, if(variation < 1e-9, 0, variation) AS cv_squared,
    if(mean_interval < 1.32, if(steady, 'SMOOTH', 'ERRATIC'), if(steady, 'INTERMITTENT', 'LUMPY')) AS pattern,
    if(abs(slope) < 1e-9, 0, slope) AS monthly_trend
FROM measures
