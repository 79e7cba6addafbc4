"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jaccard
from tallyhouse.llm.jaccard import (
    TEXTS_PER_TILE,
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)
from tallyhouse.llm.partenum import PartEnum
from tallyhouse.llm.ragged import RaggedArray, lengths_to_offsets
from tallyhouse.llm.words import TokenizedTexts
from tallyhouse.session import changed_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_words,
    with_extra_columns,
)
from tests.support import assert_same_rows, table


def _shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def _brute_force_similar_pairs(
    texts: list, threshold: str = "0.8", width: int = 5
) -> list[tuple[int, int, float]]:
    sets = [_shingles(text, width) for text in texts]
    pairs = combinations(
        (doc_id for doc_id, shingles in enumerate(sets) if shingles), 2
    )
    similarities = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in similarities
        if similarity >= Fraction(threshold)
    ]


def _brute_force_clusters(texts: list) -> list[tuple[int, int, int]]:
    labels = list(range(len(texts)))
    for a, b, _ in _brute_force_similar_pairs(texts):
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(_shingles(text)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def _build_edge_case_corpus() -> list[str | None]:
    base = generate_words("base", 120)
    boilerplate = generate_words("notice", 60)
    chain = generate_words("chain", 400)
    long_doc = generate_words("long", 30_000)
    word_lists = [
        *(replace_random_words(base, seed, seed % 7) for seed in range(60)),
        *(
            boilerplate + generate_words(("own", length), length)
            for length in range(1, 30)
        ),
        *(chain[start : start + 100] for start in range(0, 300, 9)),
        *(generate_words("growing", 20)[:length] for length in range(1, 21)),
        *(
            replace_random_words(long_doc, num_edits, num_edits)
            for num_edits in (0, 500, 900)
        ),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(base).title(),
        *[" ".join(boilerplate)] * 80,
    ]
    random.Random(0).shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÄ \n\x00\x1c\u00a0", max_size=60), max_size=6),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_set_sizes(texts, width):
    shingle_sets = TokenizedTexts.of(pa.array(texts, pa.string())).shingle_sets(width)
    assert shingle_sets.lengths().tolist() == [
        len(_shingles(text, width)) for text in texts
    ]


@pytest.mark.parametrize(
    ("threshold", "parts", "errors"),
    [(0.8, 3, 1), (0.5, 4, 2), (0.9, 1, 0), (1.0, 3, 1)],
)
def test_sets_at_threshold_share_one_of_their_rarest_signatures(
    threshold, parts, errors
):
    scheme = PartEnum(threshold, parts, errors)
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 60), *rng.integers(60, 3_000, 40).tolist()] * 3:
        features = rng.integers(0, 1 << 64, union_size, np.uint64)
        hamming_distance = int(union_size * (1 - scheme.threshold))
        offset = rng.integers(hamming_distance + 1)
        sets = [features[offset:], features[: union_size - hamming_distance + offset]]
        sizes = np.array(list(map(len, sets)))
        signatures = scheme.signatures(
            RaggedArray(np.concatenate(sets), lengths_to_offsets(sizes))
        )
        rarest_signatures = [set(), set()]
        for set_index, indices in zip(
            signatures.sets,
            scheme.rarest(signatures, sizes, _count_signature_values(signatures)),
            strict=True,
        ):
            rarest_signatures[set_index].update(
                signatures.lists.values[indices].tolist()
            )
        assert rarest_signatures[0] & rarest_signatures[1]


def _count_signature_values(signatures) -> np.ndarray:
    values = signatures.lists.values.tolist()
    counts = Counter(values)
    return np.array([counts[value] for value in values])


def test_near_duplicate_groups_match_brute_force(spark, at_scale):
    texts = _build_edge_case_corpus()
    with changed_settings(spark, {TEXTS_PER_TILE.name: "7"}):
        assert_same_rows(
            find_near_duplicate_groups(create_documents_df(spark, texts)),
            _brute_force_clusters(texts),
        )


@pytest.mark.parametrize(("threshold", "width"), [("0.8", 5), ("0.55", 2)])
def test_join_returns_all_similar_pairs_of_distinct_texts(spark, threshold, width):
    texts = _build_edge_case_corpus()
    representative_ids = {texts.index(text) for text in texts}
    with changed_settings(spark, {TEXTS_PER_TILE.name: "11"}):
        edges_df, members_df = jaccard_join(
            create_documents_df(spark, texts), float(threshold), width
        )
    assert_same_rows(
        edges_df,
        [
            edge
            for edge in _brute_force_similar_pairs(texts, threshold, width)
            if representative_ids.issuperset(edge[:2])
        ],
    )
    sizes = [len(_shingles(text, width)) for text in texts]
    assert_same_rows(
        members_df,
        [
            (i, sizes[i], texts.index(text) if sizes[i] else i)
            for i, text in enumerate(texts)
        ],
    )


@pytest.fixture
def checked_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each batch sent to exact verification."""
    original_verify, counts = jaccard._verify, []

    def verify_spy(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    return counts


def test_verified_pair_count_is_linear_in_near_duplicate_group_size(
    spark, checked_pairs
):
    texts = [
        " ".join(replace_random_words(generate_words("base", 300), seed, 1))
        for seed in range(600)
    ]
    assert (
        find_near_duplicate_groups(create_documents_df(spark, texts))
        .filter("component_id = 0")
        .count()
        == 600
    )
    assert sum(checked_pairs) <= 3 * 600


def test_large_component_without_hub_verifies_only_a_fraction_of_edges(
    spark, checked_pairs
):
    # Each text edits two of eight positions in a base text that is not in the corpus. Texts sharing a position are similar.
    base = generate_words("original", 150)
    edit_positions = list(combinations(range(10, 90, 10), 2))
    texts = [
        " ".join(
            f"own{doc_id}" if position in edit_positions[doc_id % 28] else word
            for position, word in enumerate(base)
        )
        for doc_id in range(3_000)
    ]
    assert (
        find_near_duplicate_groups(create_documents_df(spark, texts))
        .filter("component_id = 0")
        .count()
        == 3_000
    )
    assert sum(checked_pairs) < 0.1 * (13 / 28 * 3_000**2 / 2)


def test_long_variants_below_threshold_are_pruned_before_verification(
    spark, checked_pairs
):
    # Each text combines two of seven chapters. The last text extends the first enough to double its fine sketch length.
    word_lists = [
        first + second
        for first, second in combinations(
            [generate_words(("chapter", i), 1_020) for i in range(7)], 2
        )
    ]
    texts = [
        *map(" ".join, word_lists),
        " ".join(word_lists[0] + generate_words("more", 40)),
    ]
    edges_df, _ = jaccard_join(create_documents_df(spark, texts))
    assert_same_rows(edges_df, _brute_force_similar_pairs(texts))
    assert checked_pairs == [1]


def test_deduplication_keeps_one_complete_row_per_group(spark):
    words = generate_words("kept", 200)
    unrelated_text = " ".join(generate_words("other", 200))
    text = " ".join(words)
    near_duplicate = " ".join(replace_random_words(words, 0, 1))
    rows = [
        (None, text),
        (7, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (3, unrelated_text),
        (None, "alone"),
        (8, None),
        (9, None),
        (10, " "),
    ]
    documents_df = with_extra_columns(
        table(spark, "doc_id long, text string", rows),
        "identity",
        "leads",
        "digest",
        "id",
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), rows[3:])


def test_empty_input_returns_no_groups(spark):
    groups_df = find_near_duplicate_groups(
        with_extra_columns(create_documents_df(spark, []), "n_shingles", "component_id")
    )
    assert (
        groups_df.columns == ["doc_id", "n_shingles", "component_id"]
        and groups_df.isEmpty()
    )
