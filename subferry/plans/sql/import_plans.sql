WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY ord) + (SELECT coalesce(max(id), 0) FROM target_plan) AS id
    FROM ({{loadable_plans}})
    WHERE name IS NOT NULL
)
SELECT id, name, description, speed, unit, price, tx, rx, false AS inserted
FROM target_plan
UNION ALL
SELECT id, name, name || ' ' || speed || ' ' || unit, speed, unit, price, tx, rx, true
FROM numbered
ANTI JOIN target_plan USING (name, speed, unit)
QUALIFY row_number() OVER (PARTITION BY name, speed, unit ORDER BY ord) = 1
