SELECT name, location, host, port, username, NULL::BIGINT AS source_ord
FROM target_server
UNION ALL
SELECT location, location, address, port, username, ord
FROM legacy_server AS server
WHERE NOT EXISTS (FROM target_server AS stored WHERE stored.location = server.location)
    AND NOT EXISTS (FROM legacy_server AS earlier WHERE earlier.location = server.location AND earlier.ord < server.ord)
