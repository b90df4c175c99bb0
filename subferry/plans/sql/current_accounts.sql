-- The last row of each account.
SELECT *, count(*) OVER (PARTITION BY account_number) AS row_count
FROM legacy_client
WHERE account_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY ord DESC) = 1
