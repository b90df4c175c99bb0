-- For tables with at least one row.
SELECT column_name, count(*) AS row_count, count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (value <> trim(value, ' ')) AS padded_count,
    count(*) FILTER (regexp_matches(value, '[^\x00-\x7F]')) AS non_ascii_count,
    count(DISTINCT value) AS distinct_count, max(length(value)) AS max_length
FROM (SELECT * EXCLUDE (ord, password, saved_at) FROM legacy_client)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
