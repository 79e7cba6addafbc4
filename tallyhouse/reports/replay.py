"""Reconcile recorded derailments with those derived by replaying entries against target paths.

The exports don't document the app's rules, so the replay makes these assumptions:

- A goal is evaluated at the end of each UTC day, from its creation until the goal or the data ends.
- Outside its path segments, or if it has none, the target follows the goal's slope. With no segments, the target
  starts at zero for cumulative goals and at the first reading for all others.
- A goal derails when its deviation on the wrong side of the path reaches a new maximum. Earlier shortfalls don't
  count again, because a derailment resets the path to the goal's current value.
- A goal can't derail again during its grace period (`respite_days`).
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    current_date,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    sort_array,
    struct,
    try_element_at,
    unix_date,
    when,
)

from tallyhouse.functions.numbers import is_finite
from tallyhouse.functions.times import SECONDS_PER_DAY, to_utc_date, seconds_between
from tallyhouse.operators.columns import without_nulls
from tallyhouse.operators.sizing import prepare_for_reuse
from tallyhouse.operators.skew import skew_join
from tallyhouse.plans.ledger import is_derailment
from tallyhouse.reports.facts import FactTables, goal_type
from tallyhouse.reports.paths import build_path_segments
from tallyhouse.schema.staging import (
    GOAL_KEY,
    STG_DATAPOINTS,
    STG_GOALS,
    STG_PLEDGES,
    STG_SLOPE_HISTORY,
)
from tallyhouse.session import get_shuffle_partitions

# Goal types whose entries are summed. For other types an entry is a level or running total, and the daily best is used.
CUMULATIVE_GOAL_TYPES = ["hustler", "drinker", "netcalorie", "custom"]
# Goal types that must stay below their target path. All other types must stay above it.
UPPER_BOUND_GOAL_TYPES = ["fatloser", "drinker", "inboxer", "netcalorie"]

# Shortfalls within this tolerance are treated as floating-point noise.
_TOLERANCE = 1e-6


def _get_last_observed_date(facts: FactTables) -> date | None:
    """Return the latest date on which an entry or pledge event was logged. Future dates are ignored as errors."""
    timestamps = facts.entries.select("logged_at").union(
        facts.staging[STG_PLEDGES].select("logged_at")
    )
    dates = timestamps.select(to_utc_date("logged_at").alias("day"))
    return dates.agg(F.max(when(col("day") <= current_date(), col("day")))).first()[0]


def _planned_value_at(timestamp: Column | str) -> Column:
    """Return the value at `timestamp` on the line through (`end_date`, `end_value`) with slope `daily_rate`."""
    return (
        col("end_value")
        - col("daily_rate") * seconds_between(timestamp, "end_date") / SECONDS_PER_DAY
    )


def _extrapolate_segments(goals: DataFrame, segments: DataFrame) -> DataFrame:
    """Extrapolate segments before and after the path of each goal with a slope, or one segment if it has no path."""
    start_point = struct(
        col("start_date").alias("end_date"),
        _planned_value_at("start_date").alias("end_value"),
    )
    end_point = struct("end_date", "end_value")
    path_bounds = segments.groupBy(*GOAL_KEY).agg(
        F.min(start_point).alias("head"), F.max(end_point).alias("tail")
    )
    leading_sql = (
        "struct(created_at AS start_date, head.end_date AS until, head AS point)"
    )
    origin_sql = "struct(created_at AS end_date, 0D AS end_value)"
    trailing_sql = f"struct(tail.end_date AS start_date, NULL AS until, coalesce(tail, {origin_sql}) AS point)"
    goals_with_slope = goals.filter(is_finite("slope")).join(
        path_bounds, GOAL_KEY, "left"
    )
    extrapolated = goals_with_slope.selectExpr(
        "*", f"inline(array({leading_sql}, {trailing_sql}))"
    )
    return without_nulls(extrapolated, ["point"]).selectExpr(
        *goals.columns,
        "start_date",
        "until",
        "point.*",
        "slope AS daily_rate",
        "tail IS NULL AS lacks_path",
    )


def _build_replay_segments(facts: FactTables, last_day: date | None) -> DataFrame:
    """Build the path segments to replay, with the `first_day` and `last_day` whose end of day each one covers.

    Each end of day falls in only one segment, so a goal never has more segments than replayed days.
    """
    path = build_path_segments(facts.staging[STG_SLOPE_HISTORY])
    segments = prepare_for_reuse(
        without_nulls(path, ["start_date", "end_value", "daily_rate"])
    )
    goals = facts.goals.select(
        *GOAL_KEY,
        goal_type(None),
        "slope",
        "respite_days",
        expr("end_date AS closed_at"),
    )
    goals = prepare_for_reuse(without_nulls(goals, ["goal_type"]))
    explicit_segments = skew_join(segments, goals, GOAL_KEY).selectExpr(
        "*", "end_date AS until", "false AS lacks_path"
    )
    effective_start = greatest("start_date", "created_at")
    cutoff_date = lit(last_day).cast("date")
    return (
        explicit_segments.unionByName(_extrapolate_segments(goals, segments))
        .withColumns(
            {
                "first_day": to_utc_date(effective_start),
                "last_day": least(
                    date_sub(to_utc_date(least("until", "closed_at")), 1), cutoff_date
                ),
                "opening_value": _planned_value_at(effective_start),
                "adds_up": col("goal_type").isin(CUMULATIVE_GOAL_TYPES),
                "is_ceiling": col("goal_type").isin(UPPER_BOUND_GOAL_TYPES),
                "respite_days": greatest("respite_days", lit(0)),
            }
        )
        .filter(cutoff_date.isNotNull() & expr("first_day <= last_day"))
    )


def _compute_daily_shortfalls(facts: FactTables, last_day: date | None) -> DataFrame:
    """Compute the incremental `shortfall` for each replayed day. Cumulative goals start at their planned value."""
    daily_values = (
        facts.dated_values.filter(col("entry_date") <= last_day)
        .groupBy(
            *GOAL_KEY,
            col("entry_date").alias("first_day"),
            col("entry_date").alias("last_day"),
        )
        .agg(
            F.sum("value").alias("added"),
            F.max("value").alias("highest"),
            F.min("value").alias("lowest"),
        )
    )
    # Explode segments into days only after the shuffle. A goal has at most two rows per day; its entries sort first.
    timeline = (
        _build_replay_segments(facts, last_day)
        .unionByName(daily_values, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(daily_values.sparkSession), *GOAL_KEY)
        .withColumn("day", explode(sequence("first_day", "last_day")))
        .withColumn(
            "planned", _planned_value_at(date_add("day", 1).cast("timestamp_ntz"))
        )
    )
    goal_window = Window.partitionBy(*GOAL_KEY).orderBy("day", "planned")
    running_window, preceding_window = (
        goal_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )

    running_total = first("opening_value", ignorenulls=True).over(
        running_window
    ) + coalesce(F.sum("added").over(running_window), lit(0))
    latest_min, latest_max = (
        last(column, ignorenulls=True).over(running_window)
        for column in ("lowest", "highest")
    )
    actual = (
        when(col("adds_up"), running_total)
        .when(col("is_ceiling"), latest_min)
        .otherwise(latest_max)
    )
    deviation = (col("planned") - actual) * when(col("is_ceiling"), -1).otherwise(1)
    baseline = when(
        expr("lacks_path AND NOT adds_up"), first("behind").over(running_window)
    ).otherwise(0)
    deviations = without_nulls(timeline.withColumn("behind", deviation), ["behind"])
    adjusted = deviations.withColumn("behind", col("behind") - baseline)
    return adjusted.withColumn(
        "shortfall",
        col("behind") - greatest(F.max("behind").over(preceding_window), lit(0)),
    )


def _replay_goals(facts: FactTables, last_day: date | None) -> DataFrame:
    """Return one row per replayed goal with its date range and derailments (`slips`, at most one per day)."""
    derailment_candidate = when(
        col("shortfall") > _TOLERANCE, struct("day", "shortfall")
    )
    goals = (
        _compute_daily_shortfalls(facts, last_day)
        .groupBy(*GOAL_KEY)
        .agg(
            F.min("day").alias("replayed_from"),
            F.max("day").alias("replayed_to"),
            F.max("respite_days").alias("respite_days"),
            sort_array(collect_list(derailment_candidate)).alias("lows"),
        )
    )

    def append_unless_in_grace_period(acc: Column, candidate: Column) -> Column:
        in_grace_period = datediff(
            candidate["day"], try_element_at(acc, lit(-1))["day"]
        ) <= col("respite_days")
        return when(in_grace_period, acc).otherwise(concat(acc, array(candidate)))

    empty_array = array().cast("array<struct<day: date, shortfall: double>>")
    return goals.withColumn(
        "slips", aggregate("lows", empty_array, append_unless_in_grace_period)
    ).drop("lows", "respite_days")


def replay_goal_derailments(
    spark: SparkSession,
    source: str,
    last_day: date | None = None,
    tolerance_days: int = 2,
) -> DataFrame:
    """Reconcile replayed and recorded derailments, returning one row per goal and day that has either.

    The `finding` is `confirmed` if both occur within `tolerance_days`. Otherwise a replayed derailment is
    `unrecorded` (possible lost revenue), and a recorded one is `unexplained` (may need a refund), or
    `not_replayed` if the goal had no path or value to check on that day. Every derailment in the ledger is included.
    Goals are replayed through `last_day`, which defaults to the latest date with an entry or pledge event.
    """
    facts = FactTables(
        spark, source, STG_GOALS, STG_DATAPOINTS, STG_PLEDGES, STG_SLOPE_HISTORY
    )
    recorded = (
        facts.ledger.filter(is_derailment())
        .groupBy(*GOAL_KEY, to_utc_date("logged_at").alias("day"))
        .agg(
            struct(
                count("*").alias("derailments"), F.sum("charge").alias("charged")
            ).alias("record")
        )
        .groupBy(*GOAL_KEY)
        .agg(map_from_entries(collect_list(struct("day", "record"))).alias("records"))
    )
    replayed = _replay_goals(facts, last_day or _get_last_observed_date(facts))
    goals = replayed.withColumn("slips", map_from_entries("slips")).join(
        recorded, GOAL_KEY, "full"
    )
    derailment_dates = array_union(
        *(coalesce(map_keys(column), array()) for column in ("slips", "records"))
    )
    record = try_element_at("records", col("day"))
    daily_derailments = goals.withColumn("day", explode(derailment_dates)).select(
        *GOAL_KEY,
        "day",
        try_element_at("slips", col("day")).alias("shortfall"),
        coalesce(record["derailments"], lit(0)).alias("recorded_derailments"),
        coalesce(record["charged"], lit(0)).alias("charged"),
        col("day")
        .between(col("replayed_from"), col("replayed_to"))
        .alias("is_replayed"),
    )

    tolerance_window = (
        Window.partitionBy(*GOAL_KEY)
        .orderBy(unix_date("day"))
        .rangeBetween(-tolerance_days, tolerance_days)
    )
    has_replayed_derailment = count("shortfall").over(tolerance_window) > 0
    has_recorded_derailment = F.sum("recorded_derailments").over(tolerance_window) > 0
    finding = (
        when(has_replayed_derailment & has_recorded_derailment, "confirmed")
        .when(has_replayed_derailment, "unrecorded")
        .when(col("is_replayed"), "unexplained")
        .otherwise("not_replayed")
    )
    return daily_derailments.select(
        *GOAL_KEY,
        "day",
        isnotnull("shortfall").alias("fell_off_track"),
        "shortfall",
        "recorded_derailments",
        "charged",
        finding.alias("finding"),
    )
