-- The id that each name resolves to in each list.
SELECT list_name, name, min(id) AS id FROM target_code GROUP BY list_name, name
