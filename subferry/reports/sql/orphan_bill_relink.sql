SELECT orphan.*, count(DISTINCT client.account_number) AS candidates,
    CASE WHEN candidates = 1 THEN min(client.account_number) END AS relinked_account
FROM (
    SELECT DISTINCT ord, account_number, account_name FROM legacy_print ANTI JOIN legacy_client USING (account_number)
) AS orphan
LEFT JOIN legacy_client AS client
    ON nullif(lower(trim(client.account_name, ' ')), '') = lower(trim(orphan.account_name, ' '))
GROUP BY orphan.ord, orphan.account_number, orphan.account_name
