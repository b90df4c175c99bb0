SELECT *, reasons <> 'null_name' AS stops_wide
FROM (
    SELECT ord, name, price,
        concat_ws(',',
            CASE WHEN speed IS NULL THEN 'null_speed' END,
            CASE WHEN tx IS NULL THEN 'null_tx' END,
            CASE WHEN rx IS NULL THEN 'null_rx' END,
            CASE WHEN price IS NULL OR NOT regexp_full_match(price, '\s*[+-]?\d{1,16}\s*') THEN 'bad_price' END,
            CASE WHEN name IS NULL THEN 'null_name' END) AS reasons
    FROM legacy_netplan
)
WHERE reasons <> ''
