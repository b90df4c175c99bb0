SELECT ord AS source_ord, name
FROM legacy_group
QUALIFY name IS NULL OR row_number() OVER (PARTITION BY name ORDER BY ord) = 1
