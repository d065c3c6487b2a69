-- uses: current_windows, plant_stock
WITH held AS (
    SELECT material, plant, count(*) AS windows, sum(held_qty) AS held FROM current_windows WHERE is_open GROUP BY ALL
), stock AS (
    SELECT material, plant, sum(available) AS available FROM plant_stock GROUP BY ALL
)
SELECT material, plant, coalesce(windows, 0) AS commitment_count,
    coalesce(held.held, 0)::DECIMAL(28, 3) AS committed_qty,
    coalesce(available, 0)::DECIMAL(28, 3) AS available_qty,
    greatest(committed_qty - available_qty, 0)::DECIMAL(28, 3) AS shortfall_qty,
    greatest(available_qty - committed_qty, 0)::DECIMAL(28, 3) AS surplus_qty
FROM held FULL JOIN stock USING (material, plant)
