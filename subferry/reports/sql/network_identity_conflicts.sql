SELECT server_location, field, value, count(*) AS accounts,
    min(account_number) AS first_account, max(account_number) AS last_account
FROM ({{current_accounts}})
UNPIVOT (value FOR field IN (account_name, ip_address))
WHERE server_location IS NOT NULL
    AND if(field = 'account_name', value <> '',
        regexp_full_match(value, '\d{1,3}(\.\d{1,3}){3}') AND value <> '0.0.0.0')
GROUP BY server_location, field, value
HAVING count(*) >= 2
