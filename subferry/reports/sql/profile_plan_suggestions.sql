WITH plans AS (SELECT DISTINCT 0 AS id, name FROM legacy_netplan WHERE name <> ''),
unmatched AS (
    SELECT profile, count(*) AS client_rows
    FROM legacy_client
    ANTI JOIN ({{matched_profiles}}) USING (profile)
    WHERE profile <> ''
    GROUP BY profile
),
text_pairs AS (
    SELECT profile, name, lower(profile) AS a, lower(name) AS b
    FROM unmatched
    JOIN plans ON abs(length(profile) - length(name)) <= 3
)
SELECT profile, client_rows, name AS suggested_name, distance
FROM unmatched
LEFT JOIN (SELECT * FROM ({{edit_distances}}) WHERE distance <= 3) USING (profile)
QUALIFY row_number() OVER (PARTITION BY profile ORDER BY distance, name) = 1
