SELECT account, seller_name, seller_username AS seller_racfid, seller_email, manager_name AS seller_manager_name,
    manager_username AS seller_manager_racfid, manager_email AS seller_manager_email
FROM seller_alignment
WHERE starts_with(csg_desc, 'AM')
GROUP BY ALL
