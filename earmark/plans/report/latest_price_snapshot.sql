-- uses: weekly_prices
SELECT material, unit_price AS standard_price, valid_from, dchain_sales_status AS sales_status
FROM weekly_prices
WHERE is_newest
