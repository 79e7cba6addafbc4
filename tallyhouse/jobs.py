"""Job registry. A job is a public `(spark, source, ...) -> DataFrame` function in one of the modules below."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse.learning import (
    goal_success,
    patterns,
    pledge_effect,
    revenue_factors,
    segments,
    user_activity,
)
from tallyhouse.plans import (
    audits,
    builds,
    cleaning,
    deliveries,
    erasure,
    ingest,
    inspection,
    ledger,
    publishing,
    quality,
    repairs,
    steps,
    summaries,
    validation,
    warehouse,
)
from tallyhouse.reports import (
    engagement,
    estimates,
    extracts,
    funnel,
    outcomes,
    paths,
    pledges,
    replay,
    retention,
    revenue,
    team,
)
from tallyhouse.streaming import datapoints, goals, positions, sessions

Job = Callable[..., DataFrame]

_JOB_MODULES = [
    warehouse,
    publishing,
    team,
    inspection,
    ingest,
    cleaning,
    builds,
    audits,
    validation,
    quality,
    repairs,
    deliveries,
    summaries,
    erasure,
    datapoints,
    sessions,
    positions,
    goals,
    engagement,
    retention,
    funnel,
    ledger,
    pledges,
    revenue,
    outcomes,
    paths,
    replay,
    estimates,
    extracts,
    patterns,
    segments,
    goal_success,
    user_activity,
    revenue_factors,
    pledge_effect,
    steps,
]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
        and inspect.signature(member).return_annotation is DataFrame
    }


JOBS: dict[str, Job] = {
    name: job for module in _JOB_MODULES for name, job in discover_jobs(module).items()
}
