WITH date_texts AS (SELECT registration_date AS text FROM target_subscription),
months AS (
    SELECT plan_id, date_trunc('month', day)::DATE AS signup_month, count(*) AS signups
    FROM target_subscription
    LEFT JOIN ({{parsed_dates}}) ON text = registration_date
    GROUP BY ALL
)
SELECT *,
    CASE WHEN signup_month IS NOT NULL
        THEN (sum(signups) OVER (PARTITION BY plan_id ORDER BY signup_month NULLS LAST))::BIGINT END AS running_signups
FROM months
