-- uses: trailing_demand, latest_price_snapshot, current_windows
WITH prices AS (
    SELECT material, max(standard_price) AS price FROM latest_price_snapshot GROUP BY ALL
), holdings AS (
    SELECT material, sum(held_qty) AS held FROM current_windows WHERE is_open GROUP BY ALL
), valued AS (
    SELECT material, greatest(round(r12_demand_qty * price, 2), 0)::DECIMAL(38, 2) AS demand_value, held
    FROM trailing_demand FULL JOIN holdings USING (material) LEFT JOIN prices USING (material)
    WHERE material IS NOT NULL
)
SELECT material, demand_value,
    row_number() OVER by_value AS value_rank,
    sum(demand_value) OVER by_value AS cumulative_value,
    CASE
        WHEN cumulative_value - demand_value < 0.8 * sum(demand_value) OVER () THEN 'A'
        WHEN cumulative_value - demand_value < 0.95 * sum(demand_value) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class,
    coalesce(held, 0)::DECIMAL(28, 3) AS open_held_qty
FROM valued
WINDOW by_value AS (ORDER BY demand_value DESC, material)
