WITH locations AS (
    SELECT server_location, count(*) AS accounts
    FROM (
        SELECT first(server_location ORDER BY ord) AS server_location
        FROM legacy_client
        WHERE account_number IS NOT NULL AND account_number NOT IN (SELECT id FROM target_subscription)
        GROUP BY account_number
    )
    WHERE server_location IS NOT NULL
    GROUP BY server_location
)
SELECT *, (sum(accounts) OVER (ORDER BY accounts, server_location) - accounts)::BIGINT AS accounts_before,
    (1 + 10 * accounts_before // sum(accounts) OVER ())::INTEGER AS wave
FROM locations
