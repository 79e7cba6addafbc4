-- The activity types that have a group.
SELECT activity_group, unnest(types) AS activity_type
FROM (VALUES
    ('foot_sports', ['run', 'hike', 'walk']),
    ('cycle_sports', ['ride', 'virtual_ride']),
    ('water_sports', ['swim', 'canoeing', 'stand_up_paddling', 'surfing', 'rowing', 'windsurf', 'kayaking',
        'kitesurf']),
    ('winter_sports', ['ice_skate', 'alpine_ski', 'backcountry_ski', 'nordic_ski', 'snowboard', 'snowshoe']),
    ('adaptive_sports', ['wheel_chair', 'handcycle']),
    ('fitness_training', ['crossfit', 'elliptical', 'stair_stepper', 'weight_training', 'workout', 'yoga']),
    ('other', ['inline_skate', 'rock_climbing'])
) AS members(activity_group, types)
