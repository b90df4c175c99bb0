SELECT account_number, min(ord) AS first_ord, min(counter) AS counter_id,
    row_number() OVER (ORDER BY min(ord)) AS dense_id
FROM (SELECT *, row_number() OVER (ORDER BY ord) AS counter FROM legacy_client WHERE account_number IS NOT NULL)
GROUP BY account_number
