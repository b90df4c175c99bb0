SELECT CASE grouping(server_location, group_name) WHEN 0 THEN 'group' WHEN 1 THEN 'server' ELSE 'total' END AS level,
    server_location, group_name, count(*) AS client_rows,
    count(*) FILTER (lacks_email) AS no_email, count(*) FILTER (lacks_phone) AS no_phone,
    count(*) FILTER (lacks_email AND lacks_phone) AS neither,
    (client_rows - neither) / nullif(client_rows, 0) AS reachable_share
FROM ({{audited_clients}})
GROUP BY ROLLUP (server_location, group_name)
