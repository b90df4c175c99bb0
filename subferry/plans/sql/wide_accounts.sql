-- The last row of each account that the wide migration accepts.
SELECT *
FROM ({{screened_clients}})
WHERE NOT stops_wide
QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY ord DESC) = 1
