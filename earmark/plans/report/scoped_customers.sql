SELECT customer AS sold_to, customer_desc AS sold_to_name, zzna_cd AS track_code, zzna_cd_desc AS track_code_name
FROM customer_accounts
WHERE salesorg = 'CAN'
