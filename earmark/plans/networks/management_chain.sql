WITH RECURSIVE managers AS (
    SELECT username, min(manager_username) AS manager FROM employees WHERE username IS NOT NULL GROUP BY ALL
), walks AS (
    SELECT username, [username] AS visited, manager FROM managers
    UNION ALL
    SELECT w.username, list_append(visited, w.manager), m.manager
    FROM walks w LEFT JOIN managers m ON m.username = w.manager
    WHERE NOT list_contains(visited, w.manager)
)
SELECT username, visited[-1] AS ancestor_username, (len(visited) - 1)::INT AS distance,
    visited[-1] IN (SELECT username FROM managers) AS ancestor_listed,
    bool_or(list_contains(visited, manager) IS TRUE) OVER (PARTITION BY username) AS reaches_loop
FROM walks
