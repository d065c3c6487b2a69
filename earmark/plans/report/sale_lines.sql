-- The order lines that are accepted or missed sales, of any date.
SELECT *, zzna_cd AS track_code, reason_rej IS NULL AS accepted
FROM order_lines
WHERE salesorg = '2900' AND doc_type IN ('ZOR', 'ZFOR', 'ZFIL', 'ZISU') AND ship_cond IN ('WC', 'CO', 'SH')
    AND coalesce(reason_rej IN ('30', '32', '35', '65'), true)
