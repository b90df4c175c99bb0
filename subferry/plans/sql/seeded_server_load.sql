SELECT *
FROM (
    SELECT 1 AS id, 'UNKNOWN' AS location, 'UNKNOWN' AS host_addr, 'UNKNOWN' AS port, 'UNKNOWN' AS username
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY ord), location, address, port, username FROM legacy_server
)
QUALIFY location IS NULL OR row_number() OVER (PARTITION BY location ORDER BY id) = 1
