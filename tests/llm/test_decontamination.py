"""Tests that benchmark contamination matches agree with a brute-force search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import BenchmarkIndex, Decontaminator
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_physical_plan, table

# Synthetic benchmark question.
QUESTION = "Which of these rivers flows north through Übersee, and in what year?"


def _words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _find_expected_matches(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple[int, int, list[str]]:
    words = _words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = _words(item_text)
        size = min(len(item_words), ngram_size)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def _create_benchmark_df(spark, items):
    return table(spark, "item_id long, text string", items)


def _generate_random_text(rng: random.Random, num_words: int) -> str:
    return "".join(
        rng.choice(["a", "B", "ü", "7", "cd"]) + rng.choice([" ", ", ", "_", "\n"])
        for _ in range(num_words)
    )


@pytest.mark.parametrize("max_bytes", [1 << 20, 150])
def test_mark_matches_brute_force_regardless_of_benchmark_chunking(spark, max_bytes):
    rng = random.Random(1)
    items = [
        (item_id, _generate_random_text(rng, rng.randint(3, 9)))
        for item_id in range(20)
    ]
    items += [
        items[0],
        (20, items[1][1]),
        (2, "One"),
        (None, "two three"),
        (30, None),
        (31, "?!"),
    ]
    texts = [
        *(_generate_random_text(rng, rng.randint(0, 40)) for _ in range(150)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    marked_df = Decontaminator(_create_benchmark_df(spark, items), 4, max_bytes).mark(
        create_documents_df(spark, texts)
    )
    actual = [
        tuple(row)
        for row in marked_df.orderBy("doc_id")
        .select("n_words", "n_hit", "item_ids")
        .collect()
    ]
    assert actual == [_find_expected_matches(text, items, 4) for text in texts]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    def constant_window_hashes(word_hashes, width):
        return np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)

    monkeypatch.setattr(decontamination, "window_hashes", constant_window_hashes)
    index = BenchmarkIndex(["1", "2"], pa.array(["a b c", "x y"]), width=2)
    results = index.scan(pa.array(["b a c b", "q b c", "x", "y"]), pa.nulls(4))
    assert [(result["n_hit"], result["item_ids"]) for result in results] == [
        (0, []),
        (2, ["1"]),
        (0, []),
        (0, []),
    ]


def test_removes_contaminated_spans_and_documents_preserving_schema(spark):
    filler = " ".join(generate_words("filler", 1_000) * 300)
    reformatted = "WHICH of these rivers...\nflows north through Übersee and in"
    texts = [
        f"😀 é {reformatted}! Then: {QUESTION}",
        "Which of these rivers flows north",
        None,
        f"{filler} {QUESTION}",
    ]
    documents_df = with_extra_columns(
        create_documents_df(spark, texts), "findings", "n_hit", "spans"
    )
    decontaminator = Decontaminator(
        with_extra_columns(_create_benchmark_df(spark, [(1, QUESTION)]), "id")
    )

    redacted_df = decontaminator.cut_spans(documents_df)
    filtered_df = decontaminator.drop_documents(documents_df)
    assert redacted_df.dtypes == filtered_df.dtypes == documents_df.dtypes
    expected = [
        "😀 é [removed]! Then: [removed]?",
        texts[1],
        None,
        f"{filler} [removed]?",
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), enumerate(expected))
    assert_same_rows(
        filtered_df.select("doc_id", "n_hit"), [(1, "extra"), (2, "extra")]
    )
    assert_same_rows(
        decontaminator.mark(documents_df).select("doc_id", "n_hit"),
        enumerate([22, 0, 0, 12]),
    )


def test_documents_are_scanned_once_and_not_shuffled(spark):
    documents_df = spark.range(9).selectExpr("string(id) AS text")
    plan = get_physical_plan(
        Decontaminator(_create_benchmark_df(spark, [(1, QUESTION)]))
        .mark(documents_df)
        .filter("n_hit > 0")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_benchmark_or_documents(spark):
    assert (
        Decontaminator(_create_benchmark_df(spark, []))
        .drop_documents(create_documents_df(spark, [QUESTION]))
        .count()
        == 1
    )
    assert (
        Decontaminator(_create_benchmark_df(spark, [(1, QUESTION)]))
        .mark(create_documents_df(spark, []))
        .isEmpty()
    )
