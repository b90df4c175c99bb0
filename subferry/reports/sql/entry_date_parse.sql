WITH date_texts AS (SELECT date_entry AS text FROM legacy_client)
SELECT ord, date_entry,
    CASE WHEN date_entry IS NULL THEN 'missing'
        WHEN day IS NULL THEN 'fallback'
        WHEN regexp_matches(date_entry, '/\d{4}$') THEN 'm/d/yyyy'
        WHEN regexp_matches(date_entry, '/\d{2}$') THEN 'm/d/yy'
        WHEN regexp_matches(date_entry, '-\d{4}$') THEN 'm-d-yyyy'
        ELSE 'm-d-yy' END AS parsed_as,
    CASE WHEN date_entry IS NOT NULL THEN coalesce(day, TIMESTAMP '2024-01-01') END AS entry_at
FROM legacy_client
LEFT JOIN ({{parsed_dates}}) ON text = date_entry
