SELECT field, regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY field) AS share, min(ord) AS first_ord
FROM legacy_client
UNPIVOT (value FOR field IN (date_entry, due_date, contact_number, amount_due, balance, account_number))
GROUP BY field, shape
