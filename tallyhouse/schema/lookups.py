"""Static lookup tables. Labels match the app's exports, and ids are assigned from 1 in declaration order."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Lookup:
    """A static list of labels that the model stores as ids."""

    name: str
    label_column: str
    labels: tuple[str, ...]


# Monthly fee of each premium plan.
PLAN_FEES = {"beelite": 8, "planbee": 16, "infinibee": 8, "beeplus": 16, "beemium": 32}

# The snake-case activity types that belong to each activity group.
ACTIVITIES_BY_GROUP = {
    "foot_sports": ["run", "hike", "walk"],
    "cycle_sports": ["ride", "virtual_ride"],
    "water_sports": [
        "swim",
        "canoeing",
        "stand_up_paddling",
        "surfing",
        "rowing",
        "windsurf",
        "kayaking",
        "kitesurf",
    ],
    "winter_sports": [
        "ice_skate",
        "alpine_ski",
        "backcountry_ski",
        "nordic_ski",
        "snowboard",
        "snowshoe",
    ],
    "adaptive_sports": ["wheel_chair", "handcycle"],
    "fitness_training": [
        "crossfit",
        "elliptical",
        "stair_stepper",
        "weight_training",
        "workout",
        "yoga",
    ],
    "other": ["inline_skate", "rock_climbing"],
}

PREMIUM_PLANS = Lookup("premium_plans", "type", tuple(PLAN_FEES))
COMPLETION_STATUS = Lookup("completion_status", "type", ("lost", "won", "ongoing"))
GOAL_TYPES = Lookup(
    "goal_types",
    "name",
    (
        "hustler",
        "fatloser",
        "biker",
        "drinker",
        "inboxer",
        "gainer",
        "netcalorie",
        "custom",
    ),
)
DATA_SOURCES = Lookup("data_sources", "name", ("main", "fitbit", "strava"))
EVENTS = Lookup(
    "events", "type", ("RCM", "P--", "P++", "SDN", "RRL", "SHC", "CRD", "SSD", "CSD")
)
STRAVA_METRICS = Lookup(
    "strava_metrics",
    "type",
    ("duration", "number", "kilometers", "miles", "calories", "weighted_duration"),
)
ACTIVITY_GROUPS = Lookup("activity_groups", "name", tuple(ACTIVITIES_BY_GROUP))
FITBIT_METRICS = Lookup(
    "fitbit_metrics",
    "type",
    (
        "steps",
        "weight",
        "calories_in",
        "calories_out",
        "hours_slept",
        "fairly_active_time",
        "netcalorie",
        "activities",
        "water",
        "body_fat",
        "floors",
    ),
)

LOOKUPS = {
    lookup.name: lookup
    for lookup in (
        PREMIUM_PLANS,
        COMPLETION_STATUS,
        GOAL_TYPES,
        DATA_SOURCES,
        EVENTS,
        STRAVA_METRICS,
        ACTIVITY_GROUPS,
        FITBIT_METRICS,
    )
}

# The exported event codes are undocumented. We interpret this one as "the goal derailed and was charged".
DERAILMENT_EVENT = "RCM"
