WITH weeks AS (
    SELECT week_of, row_number() OVER (ORDER BY week_of) AS week_no FROM material_weeks GROUP BY week_of
), chosen AS (
    SELECT * FROM material_weeks JOIN weeks USING (week_of)
    WHERE sales_org = '2900'
    QUALIFY row_number() OVER (
        PARTITION BY material, week_of
        ORDER BY standard_price DESC NULLS LAST, std_price_unit DESC NULLS LAST, dchain_sales_status DESC NULLS LAST,
            valid_from DESC NULLS LAST
    ) = 1
), islands AS (
    SELECT *, week_no - row_number() OVER (
        PARTITION BY material, standard_price, std_price_unit, dchain_sales_status, valid_from ORDER BY week_no
    ) AS island
    FROM chosen
), runs AS (
    SELECT material, standard_price, std_price_unit, dchain_sales_status, valid_from, island,
        min(week_of) AS from_week, max(week_no) + 1 AS week_no
    FROM islands
    GROUP BY ALL
)
SELECT material, from_week, week_of AS until_week,
    (row_number() OVER (PARTITION BY material ORDER BY from_week))::INT AS version_no,
    standard_price, std_price_unit, dchain_sales_status, valid_from
FROM runs LEFT JOIN weeks USING (week_no)
