SELECT *
FROM (
    SELECT 1 AS id, 'UNKNOWN' AS name
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY ord), name FROM legacy_group
)
QUALIFY name IS NULL OR row_number() OVER (PARTITION BY name ORDER BY id) = 1
