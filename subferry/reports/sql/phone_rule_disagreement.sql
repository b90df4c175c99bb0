SELECT ord, account_number, contact_number, string_split_regex(contact_number, '; |, |/')[1] AS stored_mobile,
    if(regexp_full_match(stored_mobile, {{mobile_pattern}}), 'false_alarm', 'doubtful') AS verdict
FROM ({{audited_clients}})
WHERE lacks_phone AND length(stored_mobile) BETWEEN 6 AND 15
