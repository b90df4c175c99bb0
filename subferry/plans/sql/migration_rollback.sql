WITH clients AS (
    SELECT *, account_number AS id, if(server_location IN ('TALVERO CENTRAL', 'KESTOÑA BAY'), 2, 1) AS waves
    FROM ({{screened_clients}})
), processed AS (
    SELECT id, bool_or(NOT is_rejected AND waves = 2) AS in_pilot,
        sum(if(is_rejected, 0, waves)) AS log_rows, sum(if(is_rejected, waves, 0)) AS reject_rows
    FROM clients GROUP BY id
), states AS (
    SELECT id, log_rows, reject_rows,
        CASE WHEN id IN (SELECT id FROM target_subscription) THEN 'existing'
            WHEN in_pilot THEN 'undone' WHEN log_rows > 0 THEN 'kept' ELSE 'leftover' END AS state
    FROM (
        SELECT id FROM target_subscription UNION SELECT id FROM target_detail
        UNION SELECT id FROM clients WHERE NOT is_rejected
    ) LEFT JOIN processed USING (id)
), details AS (
    SELECT id, email, address FROM target_detail JOIN states USING (id) WHERE state <> 'kept'
    UNION ALL
    SELECT id, email, address FROM ({{import_client_children}}) JOIN states USING (id) WHERE state = 'kept'
)
SELECT id, state, (state IN ('existing', 'kept'))::BIGINT AS subscription_rows,
    (details.id IS NOT NULL)::BIGINT AS detail_rows,
    (state = 'kept')::BIGINT AS profile_rows, (state = 'kept')::BIGINT AS installation_rows, email, address,
    coalesce(log_rows, 0)::BIGINT AS log_rows, coalesce(reject_rows, 0)::BIGINT AS reject_rows
FROM states LEFT JOIN details USING (id)
