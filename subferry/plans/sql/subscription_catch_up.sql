WITH saves AS (
    SELECT id, ord, unnest(['name', 'server_name']) AS field, unnest([name, server_name]) AS stored_text,
        unnest([client_name, server_location]) AS saved_text
    FROM ({{screened_clients}})
    JOIN target_subscription ON id = account_number
    WHERE NOT is_rejected
)
SELECT id, field, stored_text, arg_max(saved_text, ord) FILTER (trim(saved_text, ' ') <> '') AS legacy_text,
    if(coalesce(trim(stored_text, ' '), '') = '' OR list_contains(list(saved_text), stored_text), 'updated', 'conflict')
        AS outcome
FROM saves
GROUP BY id, field, stored_text
HAVING legacy_text IS NOT NULL AND legacy_text IS DISTINCT FROM stored_text
