-- Every pair of a window and a sale that it matches.
-- uses: current_windows, numbered_sales
SELECT w.order_guid, s.*
FROM current_windows w JOIN numbered_sales s
    ON s.material = w.material AND s.doc_date >= w.start_date AND s.doc_date <= w.end_date
    AND w.match_key = CASE w.sale_level_flag WHEN 'SOLD_TO' THEN s.sold_to WHEN 'TRACK_CODE' THEN s.track_code
        ELSE s.plant END
