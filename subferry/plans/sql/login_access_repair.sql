WITH held AS (
    SELECT id, username, coalesce(verified, false) AND username IN (SELECT id FROM target_subscription) AS is_due,
        array(SELECT subscription_id FROM live_user_subscription WHERE user_id = login.id) AS all_links,
        array(
            SELECT subscription_id FROM live_user_subscription
            WHERE user_id = login.id AND subscription_id IN (SELECT id FROM target_subscription)
        ) AS sound_links,
        array(SELECT role_id FROM live_user_role WHERE user_id = login.id) AS roles
    FROM target_user AS login
)
SELECT id AS user_id, username,
    is_due AND NOT list_contains(sound_links, username) AS link_added,
    is_due AND NOT list_contains(roles, 3) AS role_added,
    len(all_links) - len(sound_links) AS links_removed,
    len(sound_links) + link_added::BIGINT AS links,
    nullif(array_to_string(list_sort(if(role_added, list_append(roles, 3), roles)), ','), '') AS role_ids
FROM held
