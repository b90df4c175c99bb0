WITH plans AS (FROM target_plan)
SELECT profile, client_rows, coalesce(match_count, 0) AS match_count, coalesce(plan_id, 0) AS plan_id,
    CASE WHEN bad_profile THEN 'invalid' WHEN matched.match_count IS NULL THEN 'none'
        WHEN matched.match_count = 1 THEN 'unique' ELSE 'ambiguous' END AS outcome
FROM (SELECT profile, bad_profile, count(*) AS client_rows FROM ({{screened_clients}}) GROUP BY ALL)
LEFT JOIN ({{matched_profiles}}) AS matched USING (profile)
WHERE profile IS NOT NULL
