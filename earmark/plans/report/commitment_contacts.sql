-- uses: commitments_parsed, staff_roles, account_sellers
SELECT c.order_guid, c.sold_to, c.requestor_racfid, c.inventory_analyst_racfid,
    a.inventory_analyst_name, a.inventory_analyst_email,
    r.* EXCLUDE (username, inventory_analyst_name, inventory_analyst_email)
        REPLACE (coalesce(r.requestor_name, 'EX-EMPLOYEE') AS requestor_name),
    s.* EXCLUDE (account)
FROM commitments_parsed c
LEFT JOIN staff_roles a ON a.username = c.inventory_analyst_racfid
LEFT JOIN staff_roles r ON r.username = c.requestor_racfid
LEFT JOIN account_sellers s ON s.account = c.sold_to
