-- The available quantity of each stock row in scope.
SELECT material_no AS material, plant_no AS plant,
    greatest(un_restricted_units::DECIMAL(28, 3) - open_sales_order_qty - open_delivery_qty, 0) AS available
FROM stock_balances
WHERE starts_with(plant_no, 'A')
