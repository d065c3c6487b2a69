-- Every commitments row with its dates and note read, and whether it is its commitment's current version.
WITH pieces AS (
    SELECT *, string_split(fixreq_comments_note, '_') AS piece FROM commitments
), readings AS (
    SELECT *,
        list_transform([date_from, date_to], lambda t: CASE
            WHEN regexp_full_match(t, '[0-9]{8}') AND t >= '0001' THEN try_strptime(t, '%Y%m%d')::DATE END) AS days,
        list_transform([piece[2], piece[3]], lambda t: CASE
            WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(t, ' ') AS DECIMAL(38, 0)) END) AS numbers
    FROM pieces
)
SELECT * EXCLUDE (piece, days, numbers),
    apo_product AS material,
    apo_location AS plant,
    coalesce(len(piece) = 4, false) AS well_formed,
    days[1] AS start_date,
    days[2] AS end_date,
    numbers[1] AS forecast_sale,
    numbers[2] AS forecast_frequency,
    piece[4] AS requestor_racfid,
    row_number() OVER (
        PARTITION BY order_guid
        ORDER BY loaded_at DESC, fixed_demand_indicator DESC NULLS LAST, apo_product DESC NULLS LAST,
            apo_location DESC NULLS LAST, quantity DESC NULLS LAST, reason_code DESC NULLS LAST,
            reason_code_descript DESC NULLS LAST, date_from DESC NULLS LAST, date_to DESC NULLS LAST,
            account_number DESC NULLS LAST, requestor_for_fixed DESC NULLS LAST, fixreq_comments_note DESC NULLS LAST
    ) AS version_age,
    version_age = 1 AS is_current
FROM readings
