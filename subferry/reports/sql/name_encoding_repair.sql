SELECT ord, client_name,
    client_name.regexp_replace('\x{C3}\x{B1}|n\x{303}', 'ñ', 'g').regexp_replace('\x{C3}\x{2018}|N\x{303}', 'Ñ', 'g')
        AS repaired_name,
    contains(client_name, 'ñ') AS with_enye,
    NOT with_enye AND regexp_matches(repaired_name, '[ñÑ]') AS missed,
    regexp_matches(client_name, '\x{FFFD}') AS damaged
FROM legacy_client
WHERE regexp_matches(client_name, '[^\x00-\x7F]')
