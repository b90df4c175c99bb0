-- The client profiles that match a name in plans(id, name), by trying every pair.
SELECT profile, min(plans.id) AS plan_id, count(*) AS match_count
FROM (SELECT DISTINCT CASE WHEN NOT bad_profile THEN profile END AS profile FROM ({{screened_clients}}))
JOIN plans ON lower(plans.name) LIKE lower(profile) ESCAPE '\'
GROUP BY profile
