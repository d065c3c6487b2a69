-- uses: commitment_windows
WITH RECURSIVE linked AS (
    SELECT *, (
        SELECT first(p.order_guid ORDER BY p.end_date DESC, p.order_guid)
        FROM commitment_windows p
        WHERE p.material = w.material AND p.sale_level_flag = w.sale_level_flag AND p.match_key = w.match_key
            AND p.start_date < w.start_date AND abs(p.end_date - w.start_date) <= 45
    ) AS previous_guid
    FROM commitment_windows w
), chains AS (
    SELECT order_guid, previous_guid, order_guid AS root_guid, start_date AS chain_start_date, 0 AS renewal_count,
        sold_qty AS chain_sold_qty, if(order_count = 0, 1, 0) AS idle_run
    FROM linked
    WHERE previous_guid IS NULL
    UNION ALL
    SELECT w.order_guid, w.previous_guid, root_guid, chain_start_date, renewal_count + 1, chain_sold_qty + sold_qty,
        if(order_count = 0, idle_run + 1, 0)
    FROM linked w JOIN chains p ON p.order_guid = w.previous_guid
)
SELECT * FROM chains
