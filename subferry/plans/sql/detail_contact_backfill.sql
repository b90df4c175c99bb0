WITH found AS (
    SELECT account_number AS id,
        arg_max(email, ord) FILTER (regexp_full_match(email, {{email_pattern}})) AS found_email,
        arg_max(number, ord) FILTER (regexp_full_match(number, {{mobile_pattern}})) AS found_mobile
    FROM (SELECT *, string_split_regex(contact_number, '; |, |/')[1] AS number FROM legacy_client)
    GROUP BY account_number
),
flagged AS (
    SELECT *,
        found_email IS NOT NULL AND NOT regexp_full_match(coalesce(email, ''), {{email_pattern}}) AS email_filled,
        found_mobile IS NOT NULL AND coalesce(mobile, '') = '' AS mobile_filled
    FROM target_detail
    LEFT JOIN found USING (id)
)
SELECT id, if(email_filled, found_email, email) AS email, if(mobile_filled, found_mobile, mobile) AS mobile,
    email_filled, mobile_filled
FROM flagged
