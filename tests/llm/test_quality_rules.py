"""Tests that text counts match a reference implementation and calibrated cutoffs bound the false rejection rate."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

import pytest

from tallyhouse.llm.jobs import check_quality_rules
from tallyhouse.llm.quality_rules import (
    QualityRule,
    compute_allowed_failures,
    apply_rules,
    calibrate_cutoffs,
)
from tallyhouse.llm.text_counts import with_text_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    read_corpus_table,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_physical_plan, table

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RULES = [QualityRule("high", "x", 0.0, 1.0), QualityRule("low", "y", 1.0, 0.0)]


def _compute_expected_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _create_labelled_tables(spark, rows):
    """Create the counts and labels DataFrames from (stratum, x, y, label) tuples."""
    schema = "doc_id long, n_words long, n_repeat_words long, lang string, x double, y double, quality int"
    labelled_df = table(
        spark, schema, [(doc_id, 50, 25, *row) for doc_id, row in enumerate(rows)]
    )
    return labelled_df.drop("quality"), labelled_df.select("doc_id", "quality")


def test_text_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "a\n", "\n", "\r\n", " ", "<é>", "😀\t", "$1 "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(300)]
    # Use enough trigrams to cause hash collisions.
    long_doc = generate_words("long", 200_000)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        " ".join(long_doc + long_doc[:7]),
    ]
    counts_df = with_text_counts(
        with_extra_columns(create_documents_df(spark, texts), "n_words", "fields")
    )
    assert_same_rows(
        counts_df.select("doc_id", *COUNT_COLUMNS),
        [
            (doc_id, *_compute_expected_counts(text))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert with_text_counts(create_documents_df(spark, ["ÄB c1 22"])).select(
        "n_capitals", "n_digits"
    ).first() == (2, 3)


def test_allowed_failures_match_exact_binomial_distribution(spark):
    def compute_expected(trials):
        terms = (comb(trials, k) * 19 ** (trials - k) for k in range(trials // 10))
        return (
            sum(
                Fraction(total, 20**trials) <= Fraction(1, 100)
                for total in accumulate(terms)
            )
            - 1
        )

    sample_sizes = [0, 1, 89, 90, 130, 131, 1_000, 12_345]
    result_df = compute_allowed_failures(
        table(spark, "trials long", [(size,) for size in sample_sizes * 2]), 0.05, 0.01
    )
    assert_same_rows(
        result_df,
        [
            (size, compute_expected(size))
            for size in sample_sizes
            if compute_expected(size) >= 0
        ],
    )


def test_allowed_failures_match_normal_approximation_for_a_billion_trials(spark):
    allowed_failures = (
        compute_allowed_failures(table(spark, "trials long", [(10**9,)]), 0.05, 0.025)
        .first()
        .allowed
    )
    assert allowed_failures == pytest.approx(
        5e7 - 1.959964 * (5e7 * 0.95) ** 0.5, abs=3
    )


def test_false_rejection_rate_is_within_risk_bound_per_stratum(spark):
    rng = random.Random(0)
    upper_bounds = {str(i): 0.5 + i / 50 for i in range(20)}
    positives = [
        (stratum, rng.uniform(0, bound), 1.0, 1)
        for stratum, bound in upper_bounds.items()
        for _ in range(600)
    ]
    negatives = [
        (stratum, rng.uniform(bound / 2, 1), 1.0, 0)
        for stratum, bound in upper_bounds.items()
        for _ in range(100)
    ]
    calibration = calibrate_cutoffs(
        *_create_labelled_tables(spark, positives + negatives),
        "lang",
        risk=0.2,
        rules=RULES,
    ).collect()
    true_rates = [
        1 - row.cutoffs["high"] / upper_bounds[row.stratum] for row in calibration
    ]
    assert len(true_rates) == 20 and 0.05 < min(true_rates) and max(true_rates) <= 0.2


def test_each_stratum_applies_only_rules_validated_by_its_labels(spark):
    labelled_rows = [(None, 0.0, 1.0, 1), ("odd", 0.0, -1.0, 1)] * 150 + [
        ("rare", 0.0, 1.0, 1)
    ] * 20
    unlabelled_rows = [
        (stratum, *values, None)
        for stratum in (None, "odd", "rare", "new")
        for values in ((0.5, 1.0), (None, 0.5))
    ]
    counts_df, labels_df = _create_labelled_tables(
        spark, unlabelled_rows + labelled_rows
    )
    # Duplicate rows must not inflate the calibration sample size.
    counts_df, labels_df = (
        df.unionAll(df).unionAll(df) for df in (counts_df, labels_df)
    )
    counts_df = with_extra_columns(counts_df, "stratum", "cutoffs", "kept", "id")
    result_df = apply_rules(
        counts_df,
        calibrate_cutoffs(counts_df, labels_df, "lang", rules=RULES),
        "lang",
        RULES,
    )
    assert result_df.count() == counts_df.count()
    rejected_df = (
        result_df.filter("NOT kept")
        .selectExpr("lang", "failed_rules[0]", "stratum")
        .distinct()
    )
    assert_same_rows(
        rejected_df,
        [(None, "high", "extra"), (None, "low", "extra"), ("odd", "high", "extra")],
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [
            None,
            "",
            " ".join(generate_words(0, 49)),
            " ".join(generate_words(0, 50)),
            "so " * 60,
        ],
    ],
)
def test_only_base_rule_applies_without_labels(spark, texts):
    counts_df = with_text_counts(create_documents_df(spark, texts)).selectExpr(
        "*", "'en' AS lang"
    )
    result_df = apply_rules(
        counts_df,
        calibrate_cutoffs(counts_df, _create_labelled_tables(spark, [])[1], "lang"),
        "lang",
    )
    assert_same_rows(
        result_df.select("doc_id", "kept"),
        [(doc_id, doc_id == 3) for doc_id in range(len(texts))],
    )
    assert "Python" not in get_physical_plan(result_df)


def test_job_computes_correct_counts_and_rejects_mostly_low_quality_documents(
    spark, realistic
):
    results_by_id = {
        row.doc_id: row for row in check_quality_rules(spark, realistic).collect()
    }
    for document in read_corpus_table(realistic, "documents"):
        assert results_by_id[document["doc_id"]][1:6] == _compute_expected_counts(
            document["text"]
        )
    labels = [
        row
        for row in read_corpus_table(realistic, "labels")
        if not results_by_id[row["doc_id"]].base_failed
    ]
    confusion_matrix = Counter(
        (row["quality"], results_by_id[row["doc_id"]].kept) for row in labels
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, False] >= 10
    )
