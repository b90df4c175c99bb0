-- The parsed plan rows that the wide migration accepts.
SELECT ord, raw.name, parsed.speed, parsed.unit, price_cents AS price, raw.tx, raw.rx
FROM legacy_netplan AS raw
JOIN ({{plan_field_parse}}) AS parsed USING (ord)
WHERE raw.speed IS NOT NULL AND raw.tx IS NOT NULL AND raw.rx IS NOT NULL AND price_cents IS NOT NULL
