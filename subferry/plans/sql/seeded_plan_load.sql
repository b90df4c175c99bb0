SELECT *
FROM (
    SELECT 1 AS id, 'UNKNOWN' AS name, 'UNKNOWN' AS description, 0 AS speed, 'Mbps' AS unit, 0 AS price,
        'UNKNOWN' AS tag, '0' AS tx, '0' AS rx
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY ord), name, name, speed, unit, price, name, tx, rx FROM ({{loadable_plans}})
)
QUALIFY name IS NULL OR row_number() OVER (PARTITION BY name, speed, unit ORDER BY id) = 1
