-- Each row of text_pairs with the distance between its a and b. DuckDB counts bytes, so characters beyond
-- ASCII are first swapped for control characters.
SELECT *, levenshtein(translate(a, wide, narrow), translate(b, wide, narrow))::INTEGER AS distance
FROM (
    SELECT *,
        coalesce(array_to_string(list_distinct(regexp_extract_all(a || b, '[^\x20-\x7F]')), ''), '') AS wide,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 32)], '') AS narrow
    FROM text_pairs
)
