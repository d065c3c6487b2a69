-- uses: invalid_account_errors
WITH invalid AS (
    SELECT account_number AS typed, count(DISTINCT order_guid) AS commitment_count
    FROM invalid_account_errors
    GROUP BY ALL
), named AS (
    SELECT customer AS meant, min(customername) AS suggested_name
    FROM customer_master
    WHERE customername IS NOT NULL
    GROUP BY ALL
), fits AS (
    SELECT *, 'FORMAT' AS match_type
    FROM invalid JOIN named ON nullif(ltrim(trim(typed, ' '), '0'), '') = ltrim(trim(meant, ' '), '0')
    UNION ALL
    -- levenshtein counts bytes rather than characters, so it only narrows the pairs down.
    SELECT *, 'TYPO'
    FROM invalid JOIN named ON levenshtein(typed, meant) <= 1 + strlen(typed || meant) - length(typed || meant)
    WHERE list_bool_or(list_transform(range(1, length(typed) + 2), lambda i: left(typed, i - 1) = left(meant, i - 1)
        AND (typed[i + 1:] IN (meant[i:], meant[i + 1:]) OR typed[i:] = meant[i + 1:])))
)
SELECT typed AS account_number, meant AS suggested_customer, min(match_type) AS match_type, suggested_name,
    commitment_count
FROM fits
WHERE typed <> meant
GROUP BY ALL
