-- uses: current_windows
WITH turning_days AS (
    SELECT DISTINCT material, plant, unnest([start_date, end_date + 1]) AS from_date FROM current_windows
), states AS (
    SELECT d.*, count(order_guid) AS commitment_count, coalesce(sum(held_qty), 0)::DECIMAL(28, 3) AS held_qty
    FROM turning_days d LEFT JOIN current_windows w
        ON w.material = d.material AND w.plant = d.plant AND from_date BETWEEN start_date AND end_date
    GROUP BY ALL
), changes AS (
    SELECT * FROM states
    QUALIFY [commitment_count, held_qty] IS DISTINCT FROM
        lag([commitment_count, held_qty]) OVER (PARTITION BY material, plant ORDER BY from_date)
)
SELECT material, plant, from_date,
    lead(from_date) OVER (PARTITION BY material, plant ORDER BY from_date) - 1 AS to_date,
    commitment_count, held_qty, held_qty = max(held_qty) OVER (PARTITION BY material, plant) AS is_peak
FROM changes
QUALIFY commitment_count > 0
