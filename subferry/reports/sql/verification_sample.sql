SELECT id, server_name, name, row_number() OVER (PARTITION BY server_name ORDER BY sha256(id)) AS draw,
    count(*) OVER (PARTITION BY server_name) AS stratum_rows
FROM target_subscription
QUALIFY draw <= ceil(stratum_rows / 50)
