WITH accounts AS (
    SELECT account_number,
        nullif(trim(regexp_replace(lower(client_name), ' +', ' ', 'g'), ' '), '') AS name,
        nullif(trim(regexp_replace(lower(address), ' +', ' ', 'g'), ' '), '') AS address
    FROM ({{current_accounts}})
),
text_pairs AS (
    SELECT one.account_number AS account_a, other.account_number AS account_b, one.name AS a, other.name AS b
    FROM accounts AS one
    JOIN accounts AS other ON one.address = other.address AND one.account_number < other.account_number
)
SELECT account_a, account_b, distance FROM ({{edit_distances}}) WHERE distance <= 2
