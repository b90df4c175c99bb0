WITH saves AS (FROM legacy_client WHERE account_number IS NOT NULL AND saved_at IS NOT NULL),
earlier AS (
    SELECT DISTINCT ON (account_number) *
    FROM saves
    WHERE saved_at < TIMESTAMPTZ '2023-10-01 00:00:00+00'
    ORDER BY saved_at DESC, ord DESC
),
latest AS (SELECT DISTINCT ON (account_number) * FROM saves ORDER BY saved_at DESC, ord DESC)
SELECT account_number, if(earlier.ord IS NULL, 'new', 'changed') AS change_kind,
    CASE WHEN earlier.ord IS NOT NULL THEN concat_ws(',',
        CASE WHEN earlier.client_name IS DISTINCT FROM latest.client_name THEN 'client_name' END,
        CASE WHEN earlier.server_location IS DISTINCT FROM latest.server_location THEN 'server_location' END,
        CASE WHEN earlier.address IS DISTINCT FROM latest.address THEN 'address' END,
        CASE WHEN earlier.contact_number IS DISTINCT FROM latest.contact_number THEN 'contact_number' END,
        CASE WHEN earlier.email IS DISTINCT FROM latest.email THEN 'email' END,
        CASE WHEN earlier.status IS DISTINCT FROM latest.status THEN 'status' END,
        CASE WHEN earlier.profile IS DISTINCT FROM latest.profile THEN 'profile' END) END AS changed_columns,
    earlier.ord AS old_ord, latest.ord AS new_ord
FROM latest
LEFT JOIN earlier USING (account_number)
WHERE changed_columns IS DISTINCT FROM ''
