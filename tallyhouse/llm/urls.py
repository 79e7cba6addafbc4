"""Column expressions for parsing and canonicalizing URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from tallyhouse.llm.columns import evaluate_once

_AFTER_SCHEME_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ABSOLUTE_URL_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
# Percent-encodings of letters, digits and `-._~`, which are safe to decode (RFC 3986, section 2.3).
_UNRESERVED_ESCAPE_PATTERN = "^(?i)(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
# Query parameters that identify the traffic source rather than the requested resource.
_TRACKING_PARAMETER_PATTERN = "^(?i)(utm_[a-z]+|gclid|fbclid)(=|$)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Return the ASCII-lowercased host, path and query (with `?`). All are empty if the URL is null or lacks `://`."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _AFTER_SCHEME_PATTERN, group)
        for group in (1, 2, 3)
    )
    return _ascii_lower(host), path, query


def _normalize_escapes(text: Column) -> Column:
    def normalize(chunk: Column) -> Column:
        hex_code = substr(chunk, lit(2), lit(2))
        rest = substr(chunk, lit(4))
        escape = when(
            hex_code.rlike(_UNRESERVED_ESCAPE_PATTERN), unhex(hex_code).cast("string")
        )
        escape = escape.otherwise(concat(lit("%"), upper(hex_code)))
        return when(chunk.rlike(r"^%\p{XDigit}{2}"), concat(escape, rest)).otherwise(
            chunk
        )

    return array_join(transform(split(text, "(?=%)"), normalize), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, greatest(size(stack) - 1, lit(0)))
        return (
            when(segment == ".", stack)
            .when(segment == "..", parent)
            .otherwise(array_append(stack, segment))
        )

    segments = split(substr(regexp_replace(path, r"(/\.\.?)\z", "$1/"), lit(2)), "/")
    resolved = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(path.rlike(r"/\.\.?(/|\z)|^\z"), concat(lit("/"), resolved)).otherwise(
        path
    )


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of an absolute URL. Other strings are only trimmed, and nulls are preserved.

    Lowercases the scheme and host, normalizes percent-encoding, resolves dot segments and replaces an empty path with
    `/`. Removes user info, a trailing dot on the host, default ports, tracking parameters and the fragment.
    """

    def normalize(trimmed: Column) -> Column:
        scheme, host, path, query = (
            regexp_extract(trimmed, _ABSOLUTE_URL_PATTERN, group)
            for group in (1, 2, 3, 4)
        )
        origin = _ascii_lower(
            concat(scheme, regexp_replace(host, r"\.(?=(:\d*)?\z)", ""))
        )
        origin = regexp_replace(
            origin, r"^(http://.*):(?:80)?\z|^(https://.*):(?:443)?\z", "$1$2"
        )
        params = split(_normalize_escapes(query), "&")
        clean_query = array_join(
            F.filter(
                params,
                lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
            ),
            "&",
        )
        resource = concat_ws(
            "?",
            evaluate_once(_normalize_escapes(path), _remove_dot_segments),
            when(clean_query != "", clean_query),
        )
        return when(scheme != "", concat(origin, resource)).otherwise(trimmed)

    return evaluate_once(btrim(url, lit(" \t\r\n")), normalize)
