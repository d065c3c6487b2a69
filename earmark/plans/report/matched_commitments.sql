-- Commitment expectations with their customer rows and matching level.
-- uses: commitment_expectations, scoped_customers
SELECT *,
    if(reason_code = 90019, 'MAT_PLANT', if(track_code IS NULL, 'SOLD_TO', 'TRACK_CODE')) AS sale_level_flag,
    coalesce(track_code, sold_to, plant) AS match_key
FROM commitment_expectations LEFT JOIN scoped_customers USING (sold_to)
WHERE reason_code = 90019 OR sold_to IS NOT NULL
