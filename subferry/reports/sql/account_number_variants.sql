SELECT account_number, bare_number, row_count,
    first(account_number) OVER (PARTITION BY bare_number ORDER BY row_count DESC, first_ord) AS preferred
FROM (
    SELECT account_number, ltrim(trim(account_number, ' '), '0') AS bare_number, count(*) AS row_count,
        min(ord) AS first_ord
    FROM legacy_client
    GROUP BY account_number
)
WHERE bare_number <> ''
QUALIFY count(*) OVER (PARTITION BY bare_number) >= 2
