-- The snapshot rows of the sales organisation with their exact unit price.
WITH units AS (
    SELECT *, (standard_price::DECIMAL(28, 4) * 10000000000)::HUGEINT AS price, std_price_unit::HUGEINT AS per
    FROM material_weeks
    WHERE sales_org = '2900'
)
SELECT * EXCLUDE (price, per),
    ((sign(price) * if(per = 0, 0, sign(per) * ((2 * abs(price) + abs(per)) // (2 * abs(per)))))::DECIMAL(25, 0)
        * 0.0000000001)::DECIMAL(24, 10) AS unit_price,
    dchain_sales_status IN ('DV', 'DG') AS discontinued,
    week_of = (SELECT max(week_of) FROM material_weeks) AS is_newest
FROM units
