WITH plans AS ({{import_plans}})
SELECT id, stored.plan_id AS old_plan_id, profile, coalesce(matched.plan_id, stored.plan_id) AS plan_id,
    matched.plan_id IS NOT NULL AS repaired
FROM target_subscription AS stored
LEFT JOIN ({{current_accounts}}) ON account_number = id
LEFT JOIN ({{matched_profiles}}) AS matched USING (profile)
WHERE NOT EXISTS (FROM target_plan WHERE target_plan.id = stored.plan_id)
