-- Every client row, and whether the normalised and the wide migration refuse it.
SELECT *,
    coalesce(length(regexp_extract(profile, '\\*\z')) % 2 = 1, false) AS bad_profile,
    bad_profile OR date_entry IS NULL OR account_number IS NULL AS stops_wide,
    stops_wide OR client_name IS NULL OR contact_number IS NULL OR email IS NULL AS is_rejected
FROM legacy_client
