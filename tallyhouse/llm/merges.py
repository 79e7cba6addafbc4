"""Vectorized BPE encoding using speculative tokenization and verification.

Greedy longest match proposes each word's tokens. A token sequence is the BPE encoding if and only if every adjacent
pair is the BPE encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). All pairs
are checked in one batch, and only words with an incompatible pair fall back to step-by-step merging.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.ragged import RaggedArray, concat_ranges, find_run_starts

_NO_MERGE = (1 << 31) - 1
# Vectorized code iterates once per byte of the longest word, so longer words are proposed in chunks and heap-merged.
_LONG_WORD_THRESHOLD = 64


class MergeTable:
    """A BPE merge table. Token ids are the 256 bytes followed by one id per merge, so lower ids merge first."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        token_ids = {bytes([byte]): byte for byte in range(256)}
        children = [(byte, byte) for byte in range(256)]
        for left, right in merges:
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError(
                    f"merging {left!r} and {right!r} doesn't make a new token from two older ones"
                )
            children.append((token_ids[left], token_ids[right]))
            token_ids[left + right] = len(token_ids)
        self.tokens = list(token_ids)
        self._left, self._right = np.array(children).T.copy()
        self._pairs = pd.Index(self._left[256:] * len(token_ids) + self._right[256:])

        # Never propose a token that BPE would not produce from the token's own bytes.
        reencoded = self.merge_exactly(RaggedArray.of_bytes(pa.array(self.tokens)))
        reachable = {
            self.tokens[token_id]: token_id
            for token_id in np.flatnonzero(reencoded.lengths() == 1).tolist()
        }
        prefixes = dict.fromkeys(
            token[:stop] for token in reachable for stop in range(1, len(token) + 1)
        )
        nodes = {prefix: node for node, prefix in enumerate([*prefixes, b""])}
        self._trie_root = nodes[b""]
        self._trie_edges = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes]
        )
        self._trie_tokens = np.array([reachable.get(prefix, -1) for prefix in nodes])

    def encode(self, words: RaggedArray) -> RaggedArray:
        """Return the exact BPE encoding of each word."""
        proposal = self.propose(words)
        tokens = proposal.values
        word_ids = proposal.owners()
        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        has_failed = np.zeros(len(words.offsets) - 1, bool)
        has_failed[
            word_ids[
                pair_starts[
                    ~self.are_compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True

        failed_ids = np.flatnonzero(has_failed)
        is_valid = ~has_failed[word_ids]
        reencoded = self.merge_exactly(words.take(failed_ids))
        word_ids = np.concatenate([word_ids[is_valid], failed_ids[reencoded.owners()]])
        return RaggedArray.grouped(
            np.concatenate([tokens[is_valid], reencoded.values]),
            word_ids,
            len(has_failed),
        )

    def propose(self, words: RaggedArray) -> RaggedArray:
        """Tokenize each word from left to right by greedy longest match."""
        chunk_counts = -(-words.lengths() // _LONG_WORD_THRESHOLD)
        starts = (
            np.repeat(words.offsets[:-1], chunk_counts)
            + concat_ranges(0, chunk_counts) * _LONG_WORD_THRESHOLD
        )
        stops = np.minimum(
            starts + _LONG_WORD_THRESHOLD, np.repeat(words.offsets[1:], chunk_counts)
        )
        token_at = np.full(len(words.values), -1)
        while len(starts):
            token_at[starts], ends = self._longest_matches(words.values, starts, stops)
            starts = ends[ends < stops]
            stops = stops[ends < stops]
        positions = np.flatnonzero(token_at >= 0)
        return RaggedArray(
            token_at[positions], np.searchsorted(positions, words.offsets)
        )

    def are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair is the BPE encoding of its concatenated bytes.

        Merges at the token boundary are undone in reverse order. A pair is incompatible if, at any stage, the two
        boundary tokens would have merged before that stage ended. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pair_ids = np.arange(len(left))
        stage_end = np.full(len(left), _NO_MERGE)
        while len(pair_ids):
            crosses_boundary = self._merged(left, right) < stage_end
            is_compatible[pair_ids[crosses_boundary]] = False
            is_active = ~crosses_boundary & (np.maximum(left, right) >= 256)
            pair_ids = pair_ids[is_active]
            left = left[is_active]
            right = right[is_active]
            undo_left = left > right
            stage_end = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge_exactly(self, words: RaggedArray) -> RaggedArray:
        """Run standard BPE: apply each word's lowest-rank merge, leftmost first, until none remain."""
        tokens = words.values.astype(np.int64)
        word_ids = words.owners()
        is_long = words.lengths() > _LONG_WORD_THRESHOLD
        finished = [(tokens[:0], word_ids[:0])]
        for word_id in np.flatnonzero(is_long):
            merged = self._merge_on_heap(words.row(word_id).tolist())
            finished.append((merged, np.full(len(merged), word_id)))

        tokens = tokens[~is_long[word_ids]]
        word_ids = word_ids[~is_long[word_ids]]
        while len(tokens):
            starts = find_run_starts(word_ids)
            merged = self._merged(tokens, np.roll(tokens, -1))
            merged[starts - 1] = _NO_MERGE
            best_merges = np.minimum.reduceat(
                merged << 32 | np.arange(len(tokens)), starts
            )
            can_merge = best_merges >> 32 != _NO_MERGE
            is_active = np.repeat(can_merge, np.diff(starts, append=len(tokens)))
            finished.append((tokens[~is_active], word_ids[~is_active]))
            positions = best_merges[can_merge] & 0xFFFFFFFF
            tokens[positions], is_active[positions + 1] = merged[positions], False
            tokens = tokens[is_active]
            word_ids = word_ids[is_active]
        return RaggedArray.grouped(
            *map(np.concatenate, zip(*finished, strict=True)), len(is_long)
        )

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * len(self.tokens) + right)
        return np.where(ranks < 0, _NO_MERGE, ranks + 256)

    def _longest_matches(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the longest matching token at each start offset, and its end offset."""
        tokens = np.empty_like(starts)
        ends = np.empty_like(starts)
        active_ids = np.arange(len(starts))
        nodes = np.full(len(starts), self._trie_root)
        positions = starts
        while len(active_ids):
            # A missing edge returns -1, which indexes the root and therefore has no token.
            nodes = self._trie_edges.get_indexer(nodes << 8 | data[positions])
            positions = positions + 1
            found = np.flatnonzero(self._trie_tokens[nodes] >= 0)
            tokens[active_ids[found]], ends[active_ids[found]] = (
                self._trie_tokens[nodes[found]],
                positions[found],
            )
            is_active = (nodes >= 0) & (positions < stops[active_ids])
            active_ids = active_ids[is_active]
            nodes = nodes[is_active]
            positions = positions[is_active]
        return tokens, ends

    def _merge_on_heap(self, tokens: list[int]) -> np.ndarray:
        end = len(tokens)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        heap = []

        def push_merge(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < end:
                pair = tokens[pos] * len(self.tokens) + tokens[next_pos[pos]]
                if pair in self._pairs:
                    heapq.heappush(
                        heap,
                        (
                            self._pairs.get_loc(pair) + 256,
                            pos,
                            tokens[pos],
                            tokens[next_pos[pos]],
                        ),
                    )

        for pos in range(end):
            push_merge(pos)
        while heap:
            merged, pos, left, right = heapq.heappop(heap)
            if tokens[pos] == left and tokens[next_pos[pos]] == right:
                tokens[pos], tokens[next_pos[pos]] = merged, -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_merge(prev_pos[pos])
                push_merge(pos)
        return np.array([token for token in tokens if token >= 0])
