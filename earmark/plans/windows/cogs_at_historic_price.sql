-- uses: commitment_windows, window_matches, weekly_prices
WITH prices AS (
    SELECT material, week_of, max(unit_price) AS price FROM weekly_prices WHERE unit_price IS NOT NULL GROUP BY ALL
), valued AS (
    SELECT order_guid, sum(sold) FILTER (price IS NULL) AS unpriced, sum(sold * price) AS cost
    FROM window_matches m ASOF LEFT JOIN prices p ON p.material = m.material AND m.doc_date >= p.week_of
    GROUP BY ALL
), latest AS (
    SELECT material, arg_max(price, week_of) AS price FROM prices GROUP BY ALL
)
SELECT order_guid, material, sold_qty,
    coalesce(unpriced, 0)::DECIMAL(28, 3) AS unpriced_qty,
    coalesce(round(cost, 2), 0)::DECIMAL(38, 2) AS historic_cogs,
    round(sold_qty * price, 2)::DECIMAL(38, 2) AS latest_cogs
FROM commitment_windows LEFT JOIN valued USING (order_guid) LEFT JOIN latest USING (material)
