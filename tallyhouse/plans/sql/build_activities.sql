SELECT row_number() OVER (ORDER BY activity_type)::INT AS id, activity_type AS type, members.id AS group_id
FROM (SELECT DISTINCT activity_type, activity_group FROM {{clean_strava}})
LEFT JOIN {{lookup_members}} AS members ON lookup_name = 'activity_groups' AND label = activity_group
