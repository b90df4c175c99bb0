WITH plans AS (FROM target_plan)
SELECT *, false AS inserted FROM target_subscription
UNION ALL BY NAME
SELECT *, true AS inserted FROM ({{new_subscriptions}})
