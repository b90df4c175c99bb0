-- The first accepted row of each account without a subscription.
SELECT *
FROM ({{screened_clients}})
WHERE NOT is_rejected AND account_number NOT IN (SELECT id FROM target_subscription)
QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY ord) = 1
