-- uses: weekly_prices
WITH weeks AS (
    SELECT week_of, row_number() OVER (ORDER BY week_of DESC) AS age FROM material_weeks GROUP BY week_of
), states AS (
    SELECT material, age, max(unit_price) AS price, bool_or(discontinued IS TRUE) AS ended
    FROM weekly_prices JOIN weeks USING (week_of)
    GROUP BY ALL
)
SELECT material,
    CASE
        WHEN earlier.age IS NULL THEN 'ADDED'
        WHEN later.age IS NULL THEN 'REMOVED'
        WHEN later.ended <> earlier.ended THEN if(later.ended, 'DISCONTINUED', 'REVIVED')
        WHEN later.price IS DISTINCT FROM earlier.price THEN 'REPRICED'
    END AS change_type,
    earlier.price AS old_price,
    later.price AS new_price
FROM (FROM states WHERE age = 2) earlier FULL JOIN (FROM states WHERE age = 1) later USING (material)
WHERE change_type IS NOT NULL
