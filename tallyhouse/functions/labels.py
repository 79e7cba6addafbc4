"""Map between labels and ids. Matching is case-insensitive and does not trim whitespace."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, lower, try_element_at

from tallyhouse.schema.exports import FEED_COLUMN, FEEDS
from tallyhouse.schema.lookups import COMPLETION_STATUS, Lookup


def translate(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a static mapping, returning null if absent. Uses a map literal to avoid a join."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )


def translate_label(label: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up a label with `translate`, ignoring case."""
    return translate(
        lower(label), {key.lower(): value for key, value in mapping.items()}
    )


def label_to_id(lookup: Lookup, label: Column | str) -> Column:
    """Return a label's id in a static lookup, or null if the label is unknown."""
    return translate_label(
        label, {name: label_id for label_id, name in enumerate(lookup.labels, start=1)}
    )


def id_to_label(lookup: Lookup, label_id: Column, default: str | None = None) -> Column:
    """Return the label for an id in a static lookup, or `default` if the id is unknown."""
    return coalesce(
        translate(label_id, dict(enumerate(lookup.labels, start=1))), lit(default)
    )


def status_label(code_col: str) -> Column:
    """Return the label for a staged completion status. Status codes are 0-based, while lookup ids are 1-based."""
    return id_to_label(COMPLETION_STATUS, col(code_col) + 1)


def canonicalize_label(
    lookup: Lookup, label: Column | str, default: str | None = None
) -> Column:
    """Return the lookup's canonical spelling of a label, or `default` if the label is unknown."""
    return coalesce(
        translate_label(label, {name: name for name in lookup.labels}), lit(default)
    )


def feed_rank() -> Column:
    """Return the rank of a row's feed. Lower ranks take precedence, and unknown feeds rank last."""
    ranks = {feed: rank for rank, feed in enumerate(FEEDS)}
    return coalesce(translate(col(FEED_COLUMN), ranks), lit(len(FEEDS)))
