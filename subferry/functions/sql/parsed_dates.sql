-- The day that each distinct value of date_texts(text) names, for those that name one.
SELECT text, day
FROM (
    SELECT DISTINCT text, try_strptime(replace(text, ' ', ''), ['%m/%d/%y', '%m/%d/%Y', '%m-%d-%y', '%m-%d-%Y']) AS day
    FROM date_texts
    WHERE regexp_full_match(text, '\d\d?(/( ?\d|\d\d)/|-( ?\d|\d\d)-)(\d{4}|\d\d)') AND NOT ends_with(text, '0000')
)
WHERE day IS NOT NULL
