"""Reconstruct full responses from the "not modified" revisit records in a web archive.

When a server returns 304, the crawler stores only the new headers. The payload comes from the latest earlier full
response for the same URL, provided the validators match. This follows HTTP caching rules (RFC 9111, 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    lower,
    split,
    transform,
    when,
)

from tallyhouse.llm.columns import evaluate_once
from tallyhouse.llm.urls import canonicalize_url
from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.duplicates import deduplicate_by_key
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.scratch import materialize

# Headers that a 304 must not update, because they describe the stored payload or are hop-by-hop.
_PROTECTED_HEADERS = [
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]

_IS_FULL_RESPONSE = "record_type = 'response' AND status = 200 AND is_partial IS NOT TRUE AND payload IS NOT NULL"
_IS_REVISIT = (
    "record_type = 'revisit' AND endswith(profile, '/revisit/server-not-modified')"
)


def _header_name(header: Column) -> Column:
    return lower(header["name"])


def _header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: _header_name(header) == name)["value"]


def validators_match(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return whether a 304's validators match those of a stored response.

    The 304's ETag takes precedence if present, and a weak ETag also matches a strong one with the same value. Otherwise
    its Last-Modified must equal the stored value. If it has neither header, the stored response must have neither.
    """
    old_etag, new_etag = (
        get(_header_values(headers, "etag"), 0)
        for headers in (stored_headers, revisit_headers)
    )
    old_modified, new_modified = (
        get(_header_values(headers, "last-modified"), 0)
        for headers in (stored_headers, revisit_headers)
    )
    is_match = (
        when(
            new_etag.isNotNull(),
            (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag)),
        )
        .when(new_modified.isNotNull(), new_modified == old_modified)
        .otherwise(old_etag.isNull() & old_modified.isNull())
    )
    return coalesce(is_match, lit(False))


def merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Merge a 304's updatable headers into the stored headers, replacing all stored values with the same name."""

    def drop_headers(headers: Column, names: Column) -> Column:
        return evaluate_once(
            names,
            lambda excluded: F.filter(
                headers, lambda header: ~array_contains(excluded, _header_name(header))
            ),
        )

    hop_by_hop_names = split(
        lower(array_join(_header_values(revisit_headers, "connection"), ",")),
        r"\s*,\s*",
    )
    updates = drop_headers(
        revisit_headers, concat(lit(_PROTECTED_HEADERS), hop_by_hop_names)
    )
    return evaluate_once(
        updates,
        lambda new_headers: concat(
            drop_headers(stored_headers, transform(new_headers, _header_name)),
            new_headers,
        ),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per "not modified" revisit in the output of `parse_warc`, with its `outcome`:

    - `resolved`: `headers` are merged, and `payload` comes from record `original_id`, captured at `original_date`.
    - `validator_mismatch`: that record is a different version, so the right one wasn't archived. The payload is null.
    - `no_original`: the canonical `url` has no strictly earlier complete 200 response, or the URL or date is null.

    Ties between responses with the same timestamp go to the smallest id. Duplicate revisits each produce a row, null
    headers are treated as empty, and empty payloads are restored normally. Other columns are ignored. The result is
    empty if there are no revisits.

    A URL may have any number of captures. The as-of join uses only the URLs and dates of the responses, so their
    payloads are shuffled only once.
    """
    relevant = records.filter(f"({_IS_FULL_RESPONSE}) OR ({_IS_REVISIT})")
    normalized_cols = {
        "url": canonicalize_url(col("url")),
        "headers": coalesce("headers", array()),
    }
    captures = materialize(
        relevant.select(
            "record_type", "record_id", "url", "date", "headers", "payload"
        ).withColumns(normalized_cols)
    )
    responses = captures.filter(
        "record_type = 'response' AND url IS NOT NULL AND date IS NOT NULL"
    ).drop("record_type")
    revisits = captures.filter("record_type = 'revisit'").drop("record_type", "payload")

    response_dates = responses.selectExpr("url", "date AS instant", "date").distinct()
    shifted_revisits = revisits.selectExpr(
        "*", "coalesce(date, TIMESTAMP_NTZ '0001') - INTERVAL 1 MICROSECOND AS instant"
    )
    matched = materialize(
        asof_join(
            shifted_revisits,
            response_dates,
            ["url"],
            "instant",
            "date",
            before="original_date",
        )
    )

    originals = deduplicate_by_key(responses, ["url", "date"]).toDF(
        "original_id", "url", "original_date", "stored", "payload"
    )
    outcome = (
        when(isnull("original_date"), "no_original")
        .when(validators_match(col("stored"), col("headers")), "resolved")
        .otherwise("validator_mismatch")
    )
    classified = skew_join(
        matched, originals, ["url", "original_date"], "left"
    ).withColumn("outcome", outcome)
    is_resolved = col("outcome") == "resolved"
    headers = when(is_resolved, merge_headers(col("stored"), col("headers"))).otherwise(
        col("headers")
    )
    restored = classified.withColumns(
        {"headers": headers, "payload": when(is_resolved, col("payload"))}
    )
    return restored.select(
        "record_id",
        "url",
        "date",
        "outcome",
        "original_id",
        "original_date",
        "headers",
        "payload",
    )
