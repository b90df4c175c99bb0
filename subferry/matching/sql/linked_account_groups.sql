WITH RECURSIVE held AS (
    SELECT account_number, lower(email) AS value FROM legacy_client WHERE regexp_full_match(email, {{email_pattern}})
    UNION
    SELECT account_number, right(regexp_replace(piece, '\D', '', 'g'), 10)
    FROM ({{contact_number_parts}})
    WHERE length(regexp_replace(piece, '\D', '', 'g')) BETWEEN 10 AND 12
),
genuine AS (FROM held WHERE account_number IS NOT NULL QUALIFY count(*) OVER (PARTITION BY value) <= 20),
links AS (
    SELECT DISTINCT one.account_number, other.account_number AS partner
    FROM genuine AS one
    JOIN genuine AS other USING (value)
),
reached AS (
    SELECT account_number, account_number AS origin FROM legacy_client WHERE account_number IS NOT NULL
    UNION
    SELECT partner, origin FROM reached JOIN links USING (account_number) WHERE origin < partner
)
SELECT account_number, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY account_number
