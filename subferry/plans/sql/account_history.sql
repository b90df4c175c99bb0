WITH marked AS (
    SELECT *,
        lag(ord) OVER saves IS NULL
            OR (lag(status) OVER saves IS DISTINCT FROM status)
            OR (lag(profile) OVER saves IS DISTINCT FROM profile)
            OR (lag(server_location) OVER saves IS DISTINCT FROM server_location) AS starts
    FROM legacy_client
    WHERE account_number IS NOT NULL AND saved_at IS NOT NULL
    WINDOW saves AS (PARTITION BY account_number ORDER BY saved_at, ord)
),
periods AS (
    SELECT account_number, version, status, profile, server_location,
        make_timestamp(epoch_us(min(saved_at))) AS valid_from, count(*) AS row_count
    FROM (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY account_number ORDER BY saved_at, ord) AS version
        FROM marked
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (row_count),
    lead(valid_from) OVER (PARTITION BY account_number ORDER BY version) AS valid_to, row_count
FROM periods
