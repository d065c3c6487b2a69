-- uses: management_chain, commitment_windows
SELECT ancestor_username AS username,
    count(DISTINCT c.username) AS org_size,
    max(distance) AS org_depth,
    count(order_guid) AS commitment_count,
    count(*) FILTER (order_count = 0) AS no_sale_count,
    coalesce(sum(held_qty), 0)::DECIMAL(28, 3) AS held_qty,
    coalesce(sum(sold_qty), 0)::DECIMAL(28, 3) AS sold_qty
FROM management_chain c LEFT JOIN commitment_windows ON requestor_racfid = c.username
GROUP BY ancestor_username
