WITH RECURSIVE ties AS (
    SELECT customer AS account, nullif(zzna_cd, '') AS code FROM customer_accounts WHERE salesorg = 'CAN'
    UNION
    SELECT sold_to, nullif(zzna_cd, '') FROM order_lines WHERE salesorg = '2900' AND sold_to IS NOT NULL
), links AS (
    SELECT DISTINCT a.code, b.code AS other FROM ties a JOIN ties b USING (account) WHERE b.code IS NOT NULL
), reached AS (
    SELECT code, other FROM links
    UNION
    SELECT r.code, l.other FROM reached r JOIN links l ON l.code = r.other
), code_groups AS (
    SELECT code, min(other) AS first_code, count(*) AS codes FROM reached GROUP BY ALL
), members AS (
    SELECT account, min(first_code) AS first_code, coalesce(min(codes), 0) AS codes
    FROM ties LEFT JOIN code_groups USING (code)
    GROUP BY ALL
)
SELECT account, min(account) OVER kin AS family_id, count(*) OVER kin AS family_accounts, codes AS family_track_codes
FROM members
WINDOW kin AS (PARTITION BY first_code, if(first_code IS NULL, account, NULL))
