SELECT account_number AS id, client_name AS name, server_location AS server_name,
    1::BIGINT AS detail_rows, 1::BIGINT AS profile_rows, 1::BIGINT AS installation_rows, log_rows
FROM ({{new_accounts}})
JOIN (SELECT account_number, count(*) AS log_rows FROM ({{import_log}}) GROUP BY account_number) USING (account_number)
