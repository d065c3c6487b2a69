-- uses: plant_stock
SELECT material, sum(available)::DECIMAL(28, 3) AS network_atp FROM plant_stock GROUP BY material
