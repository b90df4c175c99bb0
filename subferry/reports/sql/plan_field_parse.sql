WITH integers AS (
    SELECT DISTINCT text, try_cast(regexp_extract(text, '[+-]?\d+') AS BIGINT) AS number
    FROM (SELECT unnest([tx, rx, price]) AS text FROM legacy_netplan)
    WHERE regexp_full_match(text, '\s*[+-]?\d{1,16}\s*')
)
SELECT ord,
    CASE WHEN speed IS NOT NULL THEN coalesce(try_cast(regexp_extract(speed, '\d+') AS BIGINT), 0) END AS speed,
    regexp_extract(raw.speed, '\d+(\D*)', 1) AS unit,
    CASE WHEN tx IS NOT NULL THEN coalesce((SELECT number FROM integers WHERE text = raw.tx), 0) END AS tx,
    CASE WHEN rx IS NOT NULL THEN coalesce((SELECT number FROM integers WHERE text = raw.rx), 0) END AS rx,
    (SELECT number * 100 FROM integers WHERE text = price) AS price_cents
FROM legacy_netplan AS raw
