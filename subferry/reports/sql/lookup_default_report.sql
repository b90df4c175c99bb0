WITH known AS (
    SELECT if(list_name = 'subscription_status', 'status', list_name) AS field, name AS value FROM target_code
    UNION SELECT 'server_location', location FROM legacy_server
    UNION SELECT 'group_name', name FROM legacy_group
    UNION SELECT unnest(['server_location', 'group_name']), 'UNKNOWN'
),
unresolved AS (
    SELECT field, value, count(*) AS client_rows, count(DISTINCT account_number) AS accounts
    FROM (
        FROM legacy_client UNPIVOT INCLUDE NULLS (value FOR field IN (
            status, subscription_mode, disconnection_mode, connection_type, server_location, group_name))
    )
    ANTI JOIN known USING (field, value)
    GROUP BY field, value
)
SELECT *,
    (SELECT min(value) FROM known
        WHERE known.field = unresolved.field AND lower(trim(known.value, ' ')) = lower(trim(unresolved.value, ' ')))
        AS suggestion
FROM unresolved
