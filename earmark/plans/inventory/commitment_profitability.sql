-- uses: current_windows, window_matches
WITH days AS (
    SELECT order_guid, material, plant, held_qty,
        unnest(generate_series(start_date, least(end_date, DATE '2025-06-30'), INTERVAL 1 DAY))::DATE AS day
    FROM current_windows
), daily AS (
    SELECT order_guid, doc_date AS day, sum(sold) AS sold, sum(missed) AS missed FROM window_matches GROUP BY ALL
), stocks AS (
    SELECT *, least(held_qty, greatest(0, held_qty - coalesce(sum(sold) OVER so_far, 0))) AS stock
    FROM days LEFT JOIN daily USING (order_guid, day)
    WINDOW so_far AS (PARTITION BY order_guid ORDER BY day)
), usage AS (
    SELECT order_guid, material, plant, held_qty, (held_qty - arg_max(stock, day))::DECIMAL(18, 3) AS used_qty,
        sum(stock)::DECIMAL(28, 3) AS unit_days, coalesce(sum(missed), 0)::DECIMAL(28, 3) AS missed
    FROM stocks
    GROUP BY order_guid, material, plant, held_qty
), rates AS (
    SELECT material, max(unit_margin) FILTER (unit_margin > 0) AS margin,
        max(daily_holding_cost) FILTER (daily_holding_cost > 0) AS holding
    FROM material_costs
    GROUP BY ALL
)
SELECT order_guid, material, plant, held_qty, used_qty, unit_days,
    round(used_qty::DECIMAL(28, 3) * margin, 2)::DECIMAL(38, 2) AS earned_margin,
    round(missed * margin, 2)::DECIMAL(38, 2) AS missed_margin,
    round(unit_days * holding, 2)::DECIMAL(38, 2) AS holding_cost,
    earned_margin - holding_cost AS net_gain
FROM usage LEFT JOIN rates USING (material)
