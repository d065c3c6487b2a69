-- uses: commitment_readings
WITH defects AS (
    SELECT order_guid, loaded_at, unnest([
        if(NOT well_formed, 'NOTE_SHAPE', NULL),
        if(well_formed AND forecast_sale IS NULL, 'FORECAST_SALE', NULL),
        if(well_formed AND coalesce(forecast_frequency, 0) NOT IN (6, 12, 26, 52, 255), 'FREQUENCY', NULL),
        if(start_date IS NULL, 'START_DATE', NULL),
        if(end_date IS NULL, 'END_DATE', NULL),
        if(end_date < start_date, 'REVERSED_DATES', NULL)
    ]) AS defect
    FROM commitment_readings
)
SELECT order_guid, defect, count(*) AS row_count, max(loaded_at) AS last_loaded_at
FROM defects
WHERE defect IS NOT NULL
GROUP BY ALL
