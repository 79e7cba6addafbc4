"""Tests that WARC revisits resolve to the correct payload and headers. All records, including corrupt ones, are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col

from tallyhouse.llm.revisits import merge_headers, resolve_revisits, validators_match
from tallyhouse.llm.warc import parse_warc, read_warc
from tests.llm.corpus import with_extra_columns
from tests.support import assert_same_rows, table

NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
HEADERS_TYPE = "array<struct<name: string, value: string>>"
RECORDS_SCHEMA = (
    "record_id string, record_type string, url string, date timestamp_ntz, profile string, is_partial boolean, "
    f"status int, headers {HEADERS_TYPE}, payload binary"
)


def _make_timestamp(minute: int | None) -> datetime | None:
    """Return a timestamp near a daylight saving transition in the session time zone."""
    return (
        None if minute is None else datetime(2024, 3, 10, 1) + timedelta(minutes=minute)
    )


def _make_response_row(name, url, minute, tag='"1"', status=200, is_partial=False):
    return (
        name,
        "response",
        url,
        _make_timestamp(minute),
        None,
        is_partial,
        status,
        tag and [("ETag", tag)],
        name.encode(),
    )


def _make_revisit_row(name, url, minute, tag='"1"', profile=NOT_MODIFIED_PROFILE):
    return (
        name,
        "revisit",
        url,
        _make_timestamp(minute),
        profile,
        None,
        304,
        tag and [("etag", tag)],
        None,
    )


def _make_warc_record(
    record_type: str, day: int, block: bytes, *extra_headers: str
) -> bytes:
    lines = [
        "WARC/1.1",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{day}>",
        "WARC-Target-URI: <http://a.example/>",
    ]
    lines += [
        f"WARC-Date: 2024-01-{day:02d}T00:00:00.5Z",
        f"Content-Length: {len(block)}",
        *extra_headers,
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_resolved_revisits_match_brute_force(spark, either_scale):
    rng, records = random.Random(0), []
    for i in range(600):
        url = f"http://{rng.choice(['hot', rng.randrange(40)])}.example/"
        make_row = rng.choice([_make_response_row, _make_revisit_row])
        records.append(
            make_row(
                f"{i:03d}", url, rng.randrange(180), rng.choice(['"1"', '"1"', '"2"'])
            )
        )

    def resolve_brute_force(record_id, _, url, date, *rest):
        prior_responses = [
            row for row in records if row[1:3] == ("response", url) and row[3] < date
        ]
        if not prior_responses:
            return record_id, "no_original", None, None
        original = max(prior_responses, key=lambda row: row[3])
        etags_match = original[7][0][1] == rest[3][0][1]
        return (
            record_id,
            "resolved" if etags_match else "validator_mismatch",
            original[0],
            original[8] if etags_match else None,
        )

    expected = [resolve_brute_force(*row) for row in records if row[1] == "revisit"]
    resolved_df = resolve_revisits(table(spark, RECORDS_SCHEMA, records))
    assert len({row[1] for row in expected}) == 3
    assert_same_rows(
        resolved_df.select("record_id", "outcome", "original_id", "payload"), expected
    )


def test_uses_only_complete_responses_and_not_modified_revisits(spark):
    url = "http://a.example/"
    records = [
        *[_make_response_row("full", "HTTP://A.example:80", 1)] * 2,
        _make_response_row("error", url, 2, status=500),
        _make_response_row("truncated", url, 3, is_partial=True),
        _make_response_row("undated", url, None),
        _make_response_row("nameless", None, 1),
        _make_response_row("bare", "http://b.example/", 1, tag=None),
        *[_make_revisit_row("twice", f"{url}#top", 4)] * 2,
        _make_revisit_row(
            "by digest",
            url,
            5,
            profile=NOT_MODIFIED_PROFILE.replace(
                "server-not-modified", "identical-payload-digest"
            ),
        ),
        _make_revisit_row("undated", url, None),
        _make_revisit_row("nameless", None, 5),
        _make_revisit_row(None, "http://b.example/", 5, tag=None),
        (None,) * 9,
    ]
    resolved_df = resolve_revisits(
        with_extra_columns(
            table(spark, RECORDS_SCHEMA, records), "outcome", "original_id", "instant"
        )
    )
    expected = [
        ("twice", b"full"),
        ("twice", b"full"),
        ("undated", None),
        ("nameless", None),
        (None, b"bare"),
    ]
    assert_same_rows(resolved_df.select("record_id", "payload"), expected)
    assert resolve_revisits(table(spark, RECORDS_SCHEMA, [])).isEmpty()


def test_validators_match_compares_etag_and_last_modified(spark):
    strong_etag = ("ETag", '"1"')
    weak_etag = ("ETag", 'W/"1"')
    other_etag = ("ETag", '"2"')
    monday = ("Last-Modified", "Monday")
    friday = ("last-modified", "Friday")
    cases = [
        ([strong_etag], [weak_etag], True),
        ([weak_etag], [weak_etag], True),
        ([weak_etag], [strong_etag], False),
        ([strong_etag, monday], [other_etag, monday], False),
        ([strong_etag, monday], [strong_etag, friday], True),
        ([monday], [strong_etag, monday], False),
        ([strong_etag, monday], [monday], True),
        ([monday], [friday], False),
        ([monday], [], False),
        ([], [], True),
    ]
    headers_df = table(
        spark, f"stored {HEADERS_TYPE}, fresh {HEADERS_TYPE}, expected boolean", cases
    )
    assert headers_df.filter(
        validators_match(col("stored"), col("fresh")) == col("expected")
    ).count() == len(cases)


def test_304_response_replaces_only_permitted_headers(spark):
    stored_headers = [
        ("Content-Length", "9"),
        ("Set-Cookie", "a"),
        ("Set-Cookie", "b"),
        ("X-Hop", "old"),
        ("Server", "s"),
    ]
    revisit_headers = [
        ("content-length", "0"),
        ("set-cookie", "c"),
        ("Connection", "close, X-Hop"),
        ("x-hop", "1"),
        ("Age", "1"),
    ]
    headers_df = table(
        spark,
        f"stored {HEADERS_TYPE}, fresh {HEADERS_TYPE}",
        [(stored_headers, revisit_headers)],
    )
    merged_headers = headers_df.select(
        merge_headers(col("stored"), col("fresh"))
    ).first()[0]
    assert merged_headers == [
        stored_headers[0],
        *stored_headers[3:],
        ("set-cookie", "c"),
        ("Age", "1"),
    ]


def test_resolves_revisit_from_response_in_separate_gzip_file(spark, tmp_path):
    body = b"\x00\xff\r\n\r\nWARC/1.1\r\n" * 400_000
    response = _make_warc_record(
        "response",
        1,
        b'HTTP/1.1 200 OK\r\nETag: "1"\r\nX-Folded: a\r\n\tb\r\nAge: 1\r\n\r\n' + body,
    )
    revisit = _make_warc_record(
        "revisit",
        2,
        b'HTTP/2 304\nAge: 2\nETag: "1"\n\n',
        f"WARC-Profile: {NOT_MODIFIED_PROFILE}",
    )
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(_make_warc_record("warcinfo", 1, b"format: WARC"))
        + gzip.compress(response)
    )
    (tmp_path / "b.warc").write_bytes(revisit)
    (row,) = resolve_revisits(read_warc(spark, str(tmp_path))).collect()
    assert (row.url, row.original_id, row.payload) == ("http://a.example/", "<1>", body)
    assert row.original_date == datetime(2024, 1, 1, microsecond=500_000)
    assert row.headers == [("X-Folded", "a b"), ("Age", "2"), ("ETag", '"1"')]


def test_corrupt_archive_yields_complete_records_and_an_error_row(spark):
    valid_record = _make_warc_record("resource", 1, b"whole")
    truncated_record = _make_warc_record(
        "response", 2, b"never ends", "WARC-Truncated: time"
    )
    corrupt_archives = [
        valid_record + suffix
        for suffix in (truncated_record[:-9], b"junk\n" + valid_record, b"WARC/1")
    ]
    corrupt_archives.append(
        gzip.compress(valid_record) + gzip.compress(truncated_record)[:30]
    )
    records_df = parse_warc(
        table(
            spark,
            "content binary",
            [
                (content,)
                for content in (*corrupt_archives, truncated_record, b"", None)
            ],
        )
    )
    expected = [("<1>", False, False), (None, None, True)] * len(corrupt_archives) + [
        ("<2>", True, False)
    ]
    assert_same_rows(
        records_df.selectExpr("record_id", "is_partial", "error IS NOT NULL"), expected
    )
