-- uses: months_of_supply, latest_price_snapshot, commitment_windows
WITH prices AS (
    SELECT material, max(standard_price) AS unit_price FROM latest_price_snapshot GROUP BY ALL
), ended AS (
    SELECT material, count(*) AS windows, sum(least(held_qty, greatest(held_qty - sold_qty, 0))) AS unsold
    FROM commitment_windows
    WHERE end_date < DATE '2025-06-30'
    GROUP BY ALL
)
SELECT material, network_atp, unit_price,
    round(network_atp * unit_price, 2)::DECIMAL(38, 2) AS excess_value,
    coalesce(windows, 0) AS ended_commitments,
    least(coalesce(unsold, 0), network_atp)::DECIMAL(28, 3) AS leftover_qty,
    round(leftover_qty * unit_price, 2)::DECIMAL(38, 2) AS leftover_value
FROM months_of_supply LEFT JOIN prices USING (material) LEFT JOIN ended USING (material)
WHERE excess_indicator = 'EXCESS'
