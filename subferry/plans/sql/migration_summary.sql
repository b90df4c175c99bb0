WITH plans AS ({{import_plans}}),
counts AS (
    SELECT 'server' AS target,
        (SELECT count(*) FROM legacy_server) AS rows_read,
        0 AS rejected,
        (SELECT count(source_ord) FROM ({{import_servers}})) AS inserted,
        (SELECT count(*) FROM legacy_server SEMI JOIN target_server USING (location)) AS skipped_existing,
        (SELECT count(*) FROM target_server) AS rows_before,
        NULL AS default_plans
    UNION ALL
    SELECT 'plan',
        (SELECT count(*) FROM legacy_netplan),
        (SELECT count(*) FROM ({{plan_rejects}})),
        (SELECT count(*) FROM plans WHERE inserted),
        (SELECT count(*) FROM ({{loadable_plans}}) SEMI JOIN target_plan USING (name, speed, unit)),
        (SELECT count(*) FROM target_plan),
        NULL
    UNION ALL
    SELECT 'subscription',
        (SELECT count(*) FROM legacy_client),
        (SELECT count(*) FROM ({{client_rejects}})),
        (SELECT count(*) FROM ({{new_accounts}})),
        (SELECT count(*) FROM ({{import_log}}) WHERE account_number IN (SELECT id FROM target_subscription)),
        (SELECT count(*) FROM target_subscription),
        (SELECT count(*) FROM ({{new_accounts}}) ANTI JOIN ({{matched_profiles}}) USING (profile))
)
SELECT target, rows_read, rejected, inserted, skipped_existing,
    rows_read - rejected - inserted - skipped_existing AS skipped_repeat,
    rows_before + inserted AS rows_after, default_plans
FROM counts
