-- uses: matched_commitments
SELECT order_guid, material, plant, reason_code, start_date, end_date, sold_to, sold_to_name, track_code,
    track_code_name, sale_level_flag, match_key
FROM matched_commitments
