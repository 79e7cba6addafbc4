"""Byte-level BPE encoding and decoding that matches the output of the `tokenizers` library.

Both operations are row-wise, so they need no shuffle. Each distinct word in a batch is encoded once.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tallyhouse.llm.columns import column, with_arrow_columns
from tallyhouse.llm.merges import MergeTable
from tallyhouse.llm.pretokenizer import Pretokenizer
from tallyhouse.llm.ragged import RaggedArray

# Vocabulary files map these bytes to the same code points, and all others to consecutive code points from 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTE_MAP = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_NON_PRINTABLE_BYTE_MAP).encode("latin-1")


def _find_unsupported_options(config: dict) -> Iterator[str]:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or not pretokenizer.get("use_regex", True)
    ):
        yield "anything but byte-level BPE"
    options = [
        (config, ["normalizer"]),
        (pretokenizer, ["add_prefix_space"]),
        (
            model,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            (token, ["single_word", "lstrip", "rstrip"])
            for token in config["added_tokens"]
        ),
    ]
    yield from (
        name for section, names in options for name in names if section.get(name)
    )


class Vocabulary:
    """A BPE vocabulary loaded from `tokenizer.json` on the driver only. Truncation and padding settings are ignored."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if unsupported := list(_find_unsupported_options(config)):
            raise ValueError(
                f"{path} uses what isn't supported: {', '.join(unsupported)}"
            )
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self.merges = MergeTable(
            [(_token_to_bytes(left), _token_to_bytes(right)) for left, right in merges]
        )
        self._pretokenizer = Pretokenizer()

        token_to_id = {
            _token_to_bytes(token): token_id
            for token, token_id in config["model"]["vocab"].items()
        }
        self._ids = np.array(
            [token_to_id[token] for token in self.merges.tokens], np.int32
        )
        self._added_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        id_to_token = {
            token_id: token
            for token, token_id in [*token_to_id.items(), *self._added_ids.items()]
        }
        self._spellings = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, text_offsets = RaggedArray.of_bytes(texts)
        added_matches = list(self._added_tokens(data.tobytes(), text_offsets))
        added_starts, added_stops, added_ids = (
            np.array(added_matches, np.int64).reshape(-1, 3).T
        )
        segments = RaggedArray(
            data, np.unique(np.concatenate([text_offsets, added_starts, added_stops]))
        )
        starts = self._pretokenizer.word_starts(segments)
        if added_matches:
            starts = starts[
                np.searchsorted(added_starts, starts)
                == np.searchsorted(added_stops, starts, "right")
            ]

        words = (
            RaggedArray(data, np.append(starts, len(data)))
            .to_binary()
            .dictionary_encode()
        )
        tokens, offsets = self.merges.encode(RaggedArray.of_bytes(words.dictionary))
        # Append each added-token match after the distinct words as a single-token word.
        added_indices = np.arange(len(added_matches))
        flat_ids = np.append(self._ids[tokens], added_ids.astype(np.int32))
        id_lookup = RaggedArray(
            flat_ids, np.append(offsets, len(tokens) + added_indices + 1)
        )
        word_indices = words.indices.to_numpy().copy()
        word_indices[np.searchsorted(starts, added_starts)] = (
            len(words.dictionary) + added_indices
        )
        ids_by_word = id_lookup.take(word_indices)
        return RaggedArray(
            ids_by_word.values,
            ids_by_word.offsets[np.searchsorted(starts, text_offsets)],
        ).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten()
        is_in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings))
        )
        data, offsets = RaggedArray.of_bytes(
            self._spellings.take(pc.if_else(is_in_range, ids, None))
        )
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = RaggedArray(data, offsets[np.append(0, ends)]).to_binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _added_tokens(
        self, data: bytes, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        for start, stop in zip(
            offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
        ):
            for match in self._added_pattern.finditer(data, start, stop):
                yield *match.span(), self._added_ids[match[0]]


def encode_texts(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize `text_col` into a `token_ids` column, without truncation. Null or empty text produces no tokens.

    Special tokens are not inserted, but any that appear literally in the text are encoded. All rows are kept, including
    duplicates. Invalid UTF-8 is read as U+FFFD. An existing `token_ids` is overwritten, and empty input stays empty.
    """
    valid_text = make_valid_utf8(column(text_col))
    return with_arrow_columns(
        df,
        [valid_text],
        lambda texts: [vocabulary.encode(texts)],
        "token_ids array<int>",
    )


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode `token_ids_col` into a `decoded` text column, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return with_arrow_columns(
        df,
        [column(token_ids_col)],
        lambda ids: [vocabulary.decode(ids)],
        "decoded string",
    )


def encode_and_decode(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Combine `encode_texts` and `decode_tokens` in a single UDF, using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)]

    return with_arrow_columns(
        df,
        [make_valid_utf8(column(text_col))],
        round_trip,
        "token_ids array<int>, decoded string",
    )
