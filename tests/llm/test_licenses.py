"""Tests that license notices are detected at any offset and near misses are rejected."""

import random
import re

from tallyhouse.llm.jobs import find_licenses
from tallyhouse.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from tallyhouse.llm.licenses import LshConfig, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    read_corpus_table,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_physical_plan, table


def _normalize_text(text: str | None) -> str:
    return " " + " ".join(re.findall(r"[^\W_]+", (text or "").lower())) + " "


def _find_expected_licenses(text: str | None) -> list[str]:
    return sorted(
        {
            template.license
            for template in LICENSE_TEMPLATES
            if _normalize_text(template.text) in _normalize_text(text)
        }
    )


def _collect_licenses(scanned_df) -> list[list[str]]:
    return [row.licenses for row in scanned_df.orderBy("doc_id").collect()]


def test_detects_every_template_at_any_offset_and_document_boundary(spark):
    texts = [
        " ".join(
            [
                *generate_words((template, prefix_length), prefix_length),
                template.text.upper(),
                *generate_words(template, suffix_length),
            ]
        )
        for template in LICENSE_TEMPLATES
        for prefix_length in range(5)
        for suffix_length in (0, 1, 30)
    ]
    assert _collect_licenses(scan_licenses(create_documents_df(spark, texts))) == list(
        map(_find_expected_licenses, texts)
    )


def test_modified_notice_matches_only_at_or_above_containment_threshold(spark):
    rng, cases = random.Random(0), []
    templates = [
        LicenseTemplate(str(size), "permissive", " ".join(generate_words(size, size)))
        for size in (3, 6, 11, 21, 41, 200)
    ]
    for template in templates:
        words = template.text.split()
        for trial in range(60):
            modified_words = [
                word if rng.random() > 0.1 else "changed" for word in words
            ]
            shared_bigrams = set(zip(words, words[1:], strict=False)) & set(
                zip(modified_words, modified_words[1:], strict=False)
            )
            containment = len(shared_bigrams) / (len(words) - 1)
            cases.append(
                (
                    " ".join(generate_words(("lead", trial), trial) + modified_words),
                    containment if containment >= 0.8 else None,
                )
            )
    scanned_df = scan_licenses(
        create_documents_df(spark, [text for text, _ in cases]),
        templates,
        max_template_chars=600,
    )
    assert {None, 0.8, 1.0} <= {containment for _, containment in cases}
    assert_same_rows(
        scanned_df.select("doc_id", "containment"),
        enumerate(containment for _, containment in cases),
    )


def test_scattered_words_and_other_license_versions_do_not_match(spark):
    gap = " ".join(generate_words("gap", 40))
    texts = [
        f"all rights {gap} rights reserved",
        "under the Apache License, Version 1.1",
        "under CC BY-ND 4.0",
    ]
    assert _collect_licenses(scan_licenses(create_documents_df(spark, texts))) == [
        [],
        [],
        [],
    ]


def test_lsh_uses_fewest_bands_that_meet_false_negative_rate():
    lsh_config = LshConfig()
    num_bands = lsh_config.bands(shingles=2, distinct=2)
    assert (
        (1 - 0.5**2) ** num_bands <= lsh_config.miss < (1 - 0.5**2) ** (num_bands - 1)
    )
    assert lsh_config.bands(shingles=200, distinct=200) == 1


def test_edge_case_rows_return_one_result_per_doc_id(spark):
    long_text = (
        " ".join(generate_words("long", 1_000) * 100)
        + " Released under the MIT license. All rights reserved"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (None, None),
        (9, "CC0 1.0 Universal"),
        (9, "CC0 1.0 Universal"),
    ]
    scanned_df = scan_licenses(
        with_extra_columns(
            table(spark, "doc_id long, text string", rows), "license", "terms", "key"
        )
    )
    expected = [(doc_id, "", None) for doc_id in range(len(EDGE_CASE_TEXTS))]
    expected += [
        (None, "All-Rights-Reserved,MIT", "proprietary"),
        (9, "CC0-1.0", "public_domain"),
    ]
    assert "Python" not in get_physical_plan(scanned_df)
    assert_same_rows(
        scanned_df.selectExpr("doc_id", "array_join(licenses, ',')", "terms"), expected
    )
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_job_matches_substring_search(spark, realistic):
    expected = [
        (row["doc_id"], ",".join(_find_expected_licenses(row["text"])))
        for row in read_corpus_table(realistic, "documents")
    ]
    assert len({licenses for _, licenses in expected}) > 5
    assert_same_rows(
        find_licenses(spark, realistic).select("doc_id", "licenses"), expected
    )
