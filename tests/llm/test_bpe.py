"""Tests that BPE encoding and decoding match the reference `tokenizers` library."""

import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import Vocabulary, decode_tokens, encode_texts
from tallyhouse.llm.inputs import VOCABULARY_FILE, read_vocabulary
from tallyhouse.llm.merges import MergeTable
from tallyhouse.llm.ragged import RaggedArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_extra_columns,
)
from tests.support import get_physical_plan, table

TEXT_FRAGMENTS = [
    *"'' sStdm\n\t1!é中😀 　\x1c\x85²՘",
    "  ",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return read_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE))


def _encode_with_reference(tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def _words(word_bytes: list[bytes]) -> RaggedArray:
    return RaggedArray.of_bytes(pa.array(word_bytes, pa.binary()))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        max_size=8,
    )
)
def test_batch_encoding_matches_reference_and_round_trips(vocabulary, library, texts):
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == _encode_with_reference(library, texts)
    assert vocabulary.decode(token_ids).to_pylist() == [text or "" for text in texts]


def test_pretokenization_edge_cases_match_reference(vocabulary, library):
    texts = list(
        map("".join, product(["'", " ", "\n", "s", "l", "re", "1", "!"], repeat=5))
    )
    assert vocabulary.encode(pa.array(texts)).to_pylist() == _encode_with_reference(
        library, texts
    )


def test_long_word_encoding_matches_reference(vocabulary, library):
    texts = [
        "a" * 20_001,
        "".join(generate_words("joined", 3_000)),
        "=" * 1_000,
        " " * 700 + "x",
        "0123456789" * 50,
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == _encode_with_reference(
        library, texts
    )


@pytest.mark.parametrize("seed", range(20))
def test_token_pair_is_compatible_iff_its_bytes_encode_to_same_pair(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens[: len(tokens) // 2 + 1], k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    merge_table = MergeTable(merges)
    encoded_tokens = merge_table.merge_exactly(_words(tokens)).to_lists().to_pylist()
    pairs = list(product([ids[0] for ids in encoded_tokens if len(ids) == 1], repeat=2))
    concatenated = _words(
        [merge_table.tokens[left] + merge_table.tokens[right] for left, right in pairs]
    )
    exact_ids = merge_table.merge_exactly(concatenated).to_lists().to_pylist()
    expected = [list(pair) == ids for pair, ids in zip(pairs, exact_ids, strict=True)]
    assert merge_table.are_compatible(*np.array(pairs).T).tolist() == expected
    assert merge_table.encode(concatenated).to_lists().to_pylist() == exact_ids


def test_only_incorrect_proposals_fall_back_to_exact_merge(vocabulary, monkeypatch):
    merge_table = vocabulary.merges
    word_bytes = [word.encode() for word in generate_words("mixed", 500)]
    merge_exactly = merge_table.merge_exactly
    fallback_words = []
    proposed_ids, exact_ids = (
        encode(_words(word_bytes)).to_lists().to_pylist()
        for encode in (merge_table.propose, merge_exactly)
    )
    mismatched_words = [
        word
        for word, proposed, exact in zip(
            word_bytes, proposed_ids, exact_ids, strict=True
        )
        if proposed != exact
    ]

    def merge_exactly_spy(_, words):
        fallback_words.extend(words.to_binary().to_pylist())
        return merge_exactly(words)

    monkeypatch.setattr(MergeTable, "merge_exactly", merge_exactly_spy)
    merge_table.encode(_words(word_bytes))
    assert fallback_words == mismatched_words and 0 < len(mismatched_words) < len(
        word_bytes
    )


def test_dataframe_with_edge_case_rows_round_trips(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(generate_words("long", 1_000) * 400),
        "end<|endoftext|> start",
    ]
    documents_df = with_extra_columns(
        create_documents_df(spark, texts), "token_ids", "decoded", "fields"
    )
    result = (
        decode_tokens(encode_texts(documents_df, vocabulary), vocabulary)
        .toArrow()
        .sort_by("doc_id")
    )
    assert result.column_names == documents_df.columns
    assert result["token_ids"].to_pylist() == _encode_with_reference(library, texts)
    assert result["decoded"].to_pylist() == [text or "" for text in texts]


def test_decoding_invalid_token_sequences_matches_reference(spark, vocabulary, library):
    rng = random.Random(0)
    sequences = [[rng.randrange(300) for _ in range(12)] for _ in range(200)] + [
        [],
        [50256, 99_999, 13],
    ]
    tokens_df = table(
        spark,
        "n int, token_ids array<int>",
        enumerate([*sequences, None, [-1, None, 13]]),
    )
    decoded = [
        row.decoded
        for row in decode_tokens(tokens_df, vocabulary).orderBy("n").collect()
    ]
    assert decoded == [
        *library.decode_batch(sequences, skip_special_tokens=False),
        "",
        ".",
    ]


def test_invalid_bytes_are_encoded_as_replacement_characters(
    spark, vocabulary, library
):
    encoded_df = encode_texts(spark.sql("SELECT string(X'61FF62') AS text"), vocabulary)
    assert [encoded_df.first().token_ids] == _encode_with_reference(
        library, ["a\ufffdb"]
    )


def test_encoding_avoids_shuffle_and_handles_empty_input(spark, vocabulary):
    encoded_df = encode_texts(
        spark.range(5).selectExpr("string(id) AS text"), vocabulary
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert encode_texts(create_documents_df(spark, []), vocabulary).isEmpty()


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="end_of_word_suffix"):
        Vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
