SELECT DISTINCT ord, account_number, account_name, doc_type, amount_due,
    CASE WHEN regexp_full_match(replace(amount_due, ',', ''), '-?\d{1,9}(\.\d\d?)?')
        THEN (try_cast(replace(amount_due, ',', '') AS DECIMAL(14, 2)) * 100)::BIGINT END AS amount_cents,
    make_timestamp(epoch_us(printed_at)) AS printed_at
FROM legacy_print
