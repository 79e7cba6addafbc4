-- The members of the eight fixed lookups.
SELECT lookup_name, generate_subscripts(labels, 1)::INT AS id, unnest(labels) AS label,
    unnest(fees)::DECIMAL(10, 2) AS monthly_fee
FROM (VALUES
    ('premium_plans', ['beelite', 'planbee', 'infinibee', 'beeplus', 'beemium'], [8, 16, 8, 16, 32]),
    ('completion_status', ['lost', 'won', 'ongoing'], []),
    ('goal_types', ['hustler', 'fatloser', 'biker', 'drinker', 'inboxer', 'gainer', 'netcalorie', 'custom'], []),
    ('data_sources', ['main', 'fitbit', 'strava'], []),
    ('events', ['RCM', 'P--', 'P++', 'SDN', 'RRL', 'SHC', 'CRD', 'SSD', 'CSD'], []),
    ('strava_metrics', ['duration', 'number', 'kilometers', 'miles', 'calories', 'weighted_duration'], []),
    ('activity_groups', ['foot_sports', 'cycle_sports', 'water_sports', 'winter_sports', 'adaptive_sports',
        'fitness_training', 'other'], []),
    ('fitbit_metrics', ['steps', 'weight', 'calories_in', 'calories_out', 'hours_slept', 'fairly_active_time',
        'netcalorie', 'activities', 'water', 'body_fat', 'floors'], [])
) AS lookups(lookup_name, labels, fees)
