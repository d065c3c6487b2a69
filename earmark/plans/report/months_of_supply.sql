-- uses: network_availability, trailing_demand
WITH figures AS (
    SELECT material,
        coalesce(network_atp, 0) AS network_atp,
        coalesce(r12_demand_qty, 0) AS r12_demand_qty,
        coalesce(r12_invoice_count, 0) AS r12_invoice_count
    FROM network_availability FULL JOIN trailing_demand USING (material)
    WHERE material IS NOT NULL
), units AS (
    SELECT *, (network_atp * 1000)::HUGEINT AS stock, (r12_demand_qty * 1000)::HUGEINT AS demand FROM figures
)
SELECT * EXCLUDE (stock, demand),
    (if(demand = 0, sign(stock) * 9999990, sign(demand) * ((240 * stock + abs(demand)) // (2 * abs(demand))))
        ::DECIMAL(37, 0) * 0.1)::DECIMAL(38, 1) AS network_month_supply,
    if(network_month_supply = 999999, 'EXCESS', 'HEALTHY') AS excess_indicator
FROM units
