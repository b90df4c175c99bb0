WITH revenues AS (
    SELECT server_name, plan_id, target_plan.name AS plan_name, count(*) AS subscriptions,
        count(*) * price AS revenue_cents
    FROM target_subscription
    JOIN target_plan ON target_plan.id = plan_id
    WHERE price IS NOT NULL
        AND status_id IN (SELECT id FROM target_code WHERE list_name = 'subscription_status' AND name = 'Active')
    GROUP BY server_name, plan_id, target_plan.name, price
)
SELECT server_name,
    (row_number() OVER (PARTITION BY server_name ORDER BY revenue_cents DESC, plan_id))::INTEGER AS place,
    plan_id, plan_name, subscriptions, revenue_cents,
    (sum(revenue_cents) OVER (PARTITION BY server_name))::BIGINT AS server_revenue_cents
FROM revenues
QUALIFY place <= 3
