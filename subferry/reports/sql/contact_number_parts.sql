SELECT *,
    CASE WHEN pos >= 3 THEN 'dropped' WHEN length(piece) NOT BETWEEN 6 AND 15 THEN 'refused'
        WHEN pos = 1 THEN 'mobile' ELSE 'mobile_alt' END AS outcome
FROM (
    SELECT ord, generate_subscripts(pieces, 1)::INTEGER AS pos, account_number, unnest(pieces) AS piece
    FROM (SELECT *, string_split_regex(contact_number, '; |, |/') AS pieces FROM legacy_client)
)
