-- uses: plant_stock_cover
WITH queued AS (
    SELECT *,
        sum(surplus_qty) OVER (PARTITION BY material ORDER BY surplus_qty DESC, plant) AS given,
        sum(shortfall_qty) OVER (PARTITION BY material ORDER BY shortfall_qty DESC, plant) AS taken
    FROM plant_stock_cover
)
SELECT material, d.plant AS from_plant, r.plant AS to_plant,
    (least(d.given, r.taken) - greatest(d.given - d.surplus_qty, r.taken - r.shortfall_qty))::DECIMAL(28, 3)
        AS transfer_qty
FROM queued d JOIN queued r USING (material)
WHERE transfer_qty > 0
