-- uses: current_windows, window_matches
WITH routes AS (
    SELECT w.plant AS holding_plant, m.plant AS shipping_plant, sum(sold)::DECIMAL(28, 3) AS sold_qty,
        count(DISTINCT order_guid) AS commitment_count
    FROM current_windows w JOIN window_matches m USING (order_guid)
    WHERE accepted AND sale_level_flag <> 'MAT_PLANT'
    GROUP BY ALL
)
SELECT *, holding_plant IS DISTINCT FROM shipping_plant AS is_off_plant,
    sold_qty / nullif(sum(sold_qty) OVER (PARTITION BY holding_plant), 0) AS holding_share
FROM routes
