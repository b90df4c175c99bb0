WITH marked AS (
    SELECT *, coalesce(server_location NOT IN ('TALVERO CENTRAL', 'KESTOÑA BAY'), true) AS is_filtered
    FROM ({{screened_clients}})
)
SELECT ord, account_number, server_location,
    CASE WHEN is_filtered THEN 'filtered'
        WHEN is_rejected THEN 'rejected'
        WHEN account_number IN (SELECT id FROM target_subscription) THEN 'existing'
        WHEN ord = min(ord) OVER (PARTITION BY account_number, is_filtered, is_rejected) THEN 'inserted'
        ELSE 'repeat' END AS outcome
FROM marked
