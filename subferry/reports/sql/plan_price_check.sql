WITH last_bills AS (
    SELECT DISTINCT ON (account_number) *
    FROM ({{documents}})
    WHERE doc_type = 'BILL' AND printed_at IS NOT NULL
    ORDER BY printed_at DESC, ord DESC
)
SELECT stored.id, plan_id, ord AS bill_ord, amount_cents AS bill_cents, price AS plan_price,
    price - amount_cents AS difference,
    CASE sign(difference) WHEN 1 THEN 'dearer' WHEN 0 THEN 'same' WHEN -1 THEN 'cheaper' ELSE 'no_price' END AS state
FROM target_subscription AS stored
JOIN last_bills ON account_number = stored.id
LEFT JOIN target_plan ON target_plan.id = plan_id
