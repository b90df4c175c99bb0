SELECT server_location, count(*) AS accounts,
    count(*) FILTER (kind = 'missing') AS missing, count(*) FILTER (kind = 'guessable') AS guessable,
    count(*) FILTER (kind = 'shared') AS shared, count(*) FILTER (kind = 'other') AS other
FROM (
    SELECT server_location,
        CASE WHEN coalesce(password, '') = '' THEN 'missing'
            WHEN password = account_number OR password = account_name THEN 'guessable'
            WHEN count(*) OVER (PARTITION BY server_location, password) > 1 THEN 'shared'
            ELSE 'other' END AS kind
    FROM ({{current_accounts}})
)
GROUP BY server_location
