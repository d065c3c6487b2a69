-- uses: commitment_windows, window_matches
WITH credits AS (
    SELECT order_guid, sold, s_ord_num
    FROM window_matches JOIN commitment_windows USING (order_guid)
    WHERE accepted
    QUALIFY row_number() OVER (
        PARTITION BY sale_no
        ORDER BY list_position(['SOLD_TO', 'TRACK_CODE', 'MAT_PLANT'], sale_level_flag), start_date, order_guid
    ) = 1
)
SELECT order_guid, material, sold_qty,
    coalesce(sum(sold), 0)::DECIMAL(28, 3) AS credited_qty,
    count(DISTINCT s_ord_num) AS credited_orders,
    (sold_qty - credited_qty)::DECIMAL(28, 3) AS ceded_qty
FROM commitment_windows LEFT JOIN credits USING (order_guid)
GROUP BY order_guid, material, sold_qty
