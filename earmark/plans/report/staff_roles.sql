-- Each employees row under the column names it has as an analyst and as a requestor.
SELECT username,
    full_name AS inventory_analyst_name,
    work_email AS inventory_analyst_email,
    full_name AS requestor_name,
    work_email AS requestor_email,
    manager_username AS requestor_manager_racfid,
    manager_name AS requestor_manager_name,
    second_manager_username AS requestor_senior_manager_racfid,
    second_manager_name AS requestor_senior_manager_name
FROM employees
