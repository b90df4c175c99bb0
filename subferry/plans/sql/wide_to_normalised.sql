WITH codes AS ({{code_ids}})
SELECT id, status_id,
    coalesce((SELECT id FROM codes WHERE list_name = 'connection_type' AND name = conn_type), 1) AS connection_type_id,
    coalesce((SELECT id FROM codes WHERE list_name = 'subscription_mode' AND name = sub_mode), 1)
        AS subscription_mode_id,
    coalesce((SELECT id FROM codes WHERE list_name = 'disconnection_mode' AND name = dc_mode), 1)
        AS disconnection_mode_id,
    name,
    CASE WHEN regexp_full_match(email, {{email_pattern}}) THEN email ELSE 'N/A' END AS email,
    CASE WHEN length(pieces[1]) BETWEEN 6 AND 15 THEN pieces[1] END AS mobile,
    CASE WHEN length(pieces[2]) BETWEEN 6 AND 15 THEN pieces[2] WHEN length(cpnum_2) BETWEEN 6 AND 15 THEN cpnum_2 END
        AS mobile_alt,
    fb_link AS facebook_url, billing_address AS address, acc_name AS username, installation_address
FROM (SELECT *, string_split_regex(cpnum_1, '; |, |/') AS pieces FROM wide_subscription)
