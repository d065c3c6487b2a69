-- uses: current_windows, window_matches
WITH window_orders AS (
    SELECT order_guid, s_ord_num, min(doc_date) AS order_date, sum(sold) AS sold, sum(missed) AS missed
    FROM window_matches
    GROUP BY ALL
), running AS (
    SELECT order_guid, s_ord_num, order_date, row_number() OVER in_order AS order_position,
        sold::DECIMAL(28, 3) AS sold_qty, missed::DECIMAL(28, 3) AS missed_qty,
        (sum(sold) OVER in_order)::DECIMAL(28, 3) AS running_sold_qty
    FROM window_orders
    WINDOW in_order AS (PARTITION BY order_guid ORDER BY order_date, s_ord_num)
)
SELECT r.*,
    order_position IS NOT DISTINCT FROM min(order_position) FILTER (held_qty > 0 AND running_sold_qty >= held_qty)
        OVER (PARTITION BY order_guid) AS sells_through
FROM running r JOIN current_windows USING (order_guid)
