"""Detect and remove benchmark contamination in training documents using n-gram matching.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching ignores ASCII
case, punctuation and whitespace. An n-gram is `width` consecutive words of a benchmark item, or the whole item if it is
shorter. N-gram hashes are broadcast to avoid shuffling the documents. Every hash match is verified word by word.
"""

import pickle
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.columns import (
    column,
    unique_column_name,
    with_arrow_columns,
    with_struct_fields,
)
from tallyhouse.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from tallyhouse.llm.words import TokenizedTexts, window_hashes
from tallyhouse.sources.scratch import materialize

# Benchmark text per broadcast chunk. The index takes about ten times as many bytes.
MAX_BENCHMARK_BYTES = 16 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SPAN_SCHEMA = "struct<first_word: long, n_words: long, start: int, stop: int>"
_FINDINGS_SCHEMA = f"struct<n_words: long, n_hit: long, spans: array<{_SPAN_SCHEMA}>, item_ids: array<string>>"


def _ngrams_equal(
    words: TokenizedTexts,
    starts: np.ndarray,
    others: TokenizedTexts,
    other_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Compare pairs of n-grams word by word and return a boolean mask of the equal pairs."""
    is_equal = np.ones(len(starts), bool)
    for offset in range(width):
        is_equal &= np.asarray(
            pc.equal(words.spell(starts + offset), others.spell(other_starts + offset))
        )
    return is_equal


class _NgramIndex:
    """Inverted index from distinct n-grams of one width, sorted by hash, to the benchmark items containing them."""

    def __init__(
        self,
        words: TokenizedTexts,
        word_hashes: np.ndarray,
        item_indices: np.ndarray,
        width: int,
    ):
        counts = words.counts()[item_indices] - width + 1
        starts = concat_ranges(words.offsets[item_indices], counts)
        hashes = window_hashes(word_hashes, width)[starts]
        order = np.argsort(hashes)
        hashes, starts = hashes[order], starts[order]
        dup_indices = np.flatnonzero(hashes[1:] == hashes[:-1])
        is_new = np.ones(len(hashes), bool)
        is_new[dup_indices + 1] = ~_ngrams_equal(
            words, starts[dup_indices], words, starts[dup_indices + 1], width
        )

        self.width = width
        self._words = words
        self._hashes = hashes[is_new]
        self._starts = starts[is_new]
        self.items = RaggedArray(
            np.repeat(item_indices, counts)[order],
            np.append(np.flatnonzero(is_new), len(hashes)),
        )
        # Prefilter on the leading hash bits to reject nearly all document n-grams before the binary search.
        self._shift = 64 - len(hashes).bit_length() - 4
        self._may_occur = np.zeros(1 << 64 - self._shift, bool)
        self._may_occur[hashes >> self._shift] = True

    def find(
        self, words: TokenizedTexts, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word offset within that text, and n-gram index of each match in a batch."""
        hashes = window_hashes(word_hashes, self.width)
        starts = np.flatnonzero(self._may_occur[(hashes >> self._shift).view(np.int64)])
        low, high = (
            np.searchsorted(self._hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        starts, ngram_indices = np.repeat(starts, high - low), concat_ranges(
            low, high - low
        )
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        in_bounds = starts + self.width <= words.offsets[text_indices + 1]
        is_match = in_bounds & _ngrams_equal(
            words, starts, self._words, self._starts[ngram_indices], self.width
        )
        return (
            text_indices[is_match],
            (starts - words.offsets[text_indices])[is_match],
            ngram_indices[is_match],
        )


def _merge_spans(
    words: TokenizedTexts, text_idx: int, word_ranges: list[tuple[np.ndarray, int]]
) -> list[dict]:
    """Merge overlapping or adjacent word ranges, given as (start offsets, length), into spans with character offsets."""
    deltas = np.zeros(
        words.offsets[text_idx + 1] - words.offsets[text_idx] + 1, np.int64
    )
    for first_words, length in word_ranges:
        np.add.at(deltas, first_words, 1)
        np.add.at(deltas, first_words + length, -1)
    word_starts, word_stops = (
        np.flatnonzero(np.diff(np.cumsum(deltas) > 0, prepend=False)).reshape(-1, 2).T
    )
    byte_to_char = lengths_to_offsets((words.texts.row(text_idx) & 0xC0) != 0x80)
    char_starts = byte_to_char[
        words.starts[words.offsets[text_idx] + word_starts]
        - words.texts.offsets[text_idx]
    ]
    char_stops = byte_to_char[
        words.stops[words.offsets[text_idx] + word_stops - 1]
        - words.texts.offsets[text_idx]
    ]
    spans = np.column_stack(
        [word_starts, word_stops - word_starts, char_starts, char_stops]
    ).tolist()
    return [
        dict(zip(("first_word", "n_words", "start", "stop"), span, strict=True))
        for span in spans
    ]


class BenchmarkIndex:
    """N-gram index over a set of benchmark items."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, width: int):
        words = TokenizedTexts.of(texts, _SEPARATORS)
        hashes = words.hashes()
        widths = np.minimum(words.counts(), width)
        self._item_ids = item_ids
        self._sets = [
            _NgramIndex(words, hashes, np.flatnonzero(widths == n), n)
            for n in set(widths.tolist()) - {0}
        ]

    def scan(self, texts: pa.Array, earlier: pa.Array) -> list[dict]:
        """Return the findings for each text, merged with the `earlier` findings from other benchmark chunks."""
        words = TokenizedTexts.of(texts, _SEPARATORS)
        hashes = words.hashes()
        word_ranges = defaultdict(list)
        item_ids = defaultdict(set)
        for index in self._sets:
            text_indices, first_words, ngram_indices = index.find(words, hashes)
            for text_idx, start, n_matches in zip(
                *np.unique(text_indices, return_index=True, return_counts=True),
                strict=True,
            ):
                word_ranges[text_idx].append(
                    (first_words[start : start + n_matches], index.width)
                )
                item_indices = np.unique(
                    index.items.take(
                        np.unique(ngram_indices[start : start + n_matches])
                    ).values
                )
                item_ids[text_idx].update(
                    self._item_ids[item_idx] for item_idx in item_indices
                )
        for text_idx, prior in enumerate(earlier.to_pylist()):
            if prior and prior["spans"]:
                word_ranges[text_idx].extend(
                    (np.array([span["first_word"]]), span["n_words"])
                    for span in prior["spans"]
                )
                item_ids[text_idx].update(prior["item_ids"])

        findings = []
        for text_idx, n_words in enumerate(words.counts().tolist()):
            spans = (
                _merge_spans(words, text_idx, word_ranges[text_idx])
                if text_idx in word_ranges
                else []
            )
            n_hit = sum(span["n_words"] for span in spans)
            matched_ids = sorted(item_ids[text_idx] - {None})
            findings.append(
                {
                    "n_words": n_words,
                    "n_hit": n_hit,
                    "spans": spans,
                    "item_ids": matched_ids,
                }
            )
        return findings


def _split_benchmark(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into chunks of at most `max_bytes`, not counting each chunk's largest item."""
    item_bytes = octet_length(concat_ws(" ", "id", "text"))
    for n_chunks in (1 << power for power in count()):
        chunk_id = pmod(xxhash64("id", "text"), lit(n_chunks))
        chunk_sizes = items.groupBy(chunk_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        if chunk_sizes.filter(col("load") > max_bytes).isEmpty():
            return [items.filter(chunk_id == index) for index in range(n_chunks)]


def _scan_benchmark_chunk(
    documents: DataFrame, text_col: str, findings_col: str, items: DataFrame, width: int
) -> DataFrame:
    table = items.toArrow()
    index = BenchmarkIndex(
        table["id"].to_pylist(), table["text"].combine_chunks(), width
    )
    # Serialize with cloudpickle first: a plain broadcast would pickle the index's class by reference, not by value.
    broadcast_index = documents.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(index)
    )
    index_cache = []

    def scan(texts: pa.Array, earlier: pa.Array) -> list[list[dict]]:
        if not index_cache:
            index_cache.append(pickle.loads(broadcast_index.value))
        return [index_cache[0].scan(texts, earlier)]

    return with_arrow_columns(
        documents,
        [column(text_col), col(findings_col)],
        scan,
        f"{findings_col} {_FINDINGS_SCHEMA}",
    )


class Decontaminator:
    """Check documents for n-gram overlap with a benchmark table of `item_id` and `text`.

    A benchmark larger than `max_bytes` is broadcast in chunks of that size, with one document scan per chunk.
    Null and blank texts never match. Items with a null id are matched but omitted from `item_ids`, and benchmark items
    are deduplicated. Each document is scanned in full and independently, including duplicates. Either table may be empty.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        width: int = 10,
        max_bytes: int = MAX_BENCHMARK_BYTES,
    ):
        if width < 1 or max_bytes < 0:
            raise ValueError(
                "a window needs at least one word, and max_bytes can't be negative"
            )
        items = benchmark.select(
            col("item_id").cast("string").alias("id"), "text"
        ).distinct()
        self._parts = _split_benchmark(items, max_bytes)
        self._width = width

    def mark(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `n_words`, the matched word count `n_hit`, the matched `spans`, and the sorted matching `item_ids`.

        Each span has `first_word`, `n_words` and the character range [`start`, `stop`). All offsets are zero-based.
        The four added columns overwrite any of the same name. `drop_documents` and `cut_spans` add no columns.
        """
        scanned, findings_col = self._scan(documents, text_col)
        return with_struct_fields(scanned, col(findings_col)).drop(findings_col)

    def drop_documents(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter out documents that contain any benchmark n-gram."""
        scanned, findings_col = self._scan(documents, text_col)
        return scanned.filter(col(findings_col)["n_hit"] == 0).drop(findings_col)

    def cut_spans(
        self, documents: DataFrame, text_col: str = "text", marker: str = "[removed]"
    ) -> DataFrame:
        """Replace each matched span with `marker`. The word in the marker prevents new matches across the gap."""
        scanned, findings_col = self._scan(documents, text_col)
        spans = col(findings_col)["spans"]
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], F.length(column(text_col)))

        def slice_text(start: Column, stop: Column) -> Column:
            return column(text_col).substr(start + 1, stop - start)

        redacted = when(
            size(spans) > 0, array_join(zip_with(starts, stops, slice_text), marker)
        )
        return scanned.withColumn(text_col, coalesce(redacted, column(text_col))).drop(
            findings_col
        )

    def _scan(self, documents: DataFrame, text_col: str) -> tuple[DataFrame, str]:
        findings_col = unique_column_name(documents, "findings")
        scanned = documents.withColumn(findings_col, lit(None).cast(_FINDINGS_SCHEMA))
        for i, chunk in enumerate(self._parts):
            # Materialize between scans so executors hold only one benchmark chunk in memory at a time.
            scanned = _scan_benchmark_chunk(
                materialize(scanned) if i else scanned,
                text_col,
                findings_col,
                chunk,
                self._width,
            )
        return scanned, findings_col
