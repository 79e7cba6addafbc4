"""Filter a corpus down to near-duplicate candidates and the signatures needed to match them.

Nearly all signatures occur in only one text. These are pruned while still packed, and only the rest become rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    unhex,
)

from tallyhouse.llm.columns import iter_batch_slices, with_arrow_columns
from tallyhouse.llm.partenum import PartEnum, Signatures
from tallyhouse.llm.ragged import RaggedArray, lengths_to_offsets, find_run_starts
from tallyhouse.llm.words import TokenizedTexts
from tallyhouse.operators.skew import skew_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

# Sketch size in 64-bit words. Each shingle flips one bit, so the Hamming distance between two sketches is a lower bound
# on the size of the symmetric difference of their shingle sets.
SKETCH_WORDS = 8
# Minimum fine sketch size in words, doubled until there are at least two bits per shingle. The fine sketch also
# distinguishes long texts and near misses, but is too large to shuffle with every signature.
_FINE_SKETCH_WORDS = 64

_SIGNATURES_PER_BUCKET = 250_000
_SIGNATURES_PER_FLUSH = 1_000_000
_SIGNATURE_BATCH_SCHEMA = "route int, bucket long, is_shared boolean, remainders array<int>, nodes array<long>"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest that identifies a text. Null is treated as empty."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def deduplicate_texts(
    documents: DataFrame, scheme: PartEnum, shingle_width: int
) -> DataFrame:
    """Deduplicate (`id`, `text`) rows by text and materialize them with a `node` id, `first_id` and shingle set `size`."""

    def compute_sizes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sizes = TokenizedTexts.of(texts).shingle_sets(shingle_width).lengths()
        return sizes, scheme.fewest_shared(sizes)

    by_digest = documents.groupBy(text_digest(col("text")).alias("digest"))
    texts = by_digest.agg(
        F.min("id").alias("first_id"), any_value("text").alias("text")
    )
    with_sizes = with_arrow_columns(
        texts, [col("text")], compute_sizes, "size long, fewest_shared long"
    )
    return materialize(with_sizes.withColumn("node", monotonically_increasing_id()))


def _compute_sketches(
    shingle_sets: RaggedArray, words_per_sketch: np.ndarray
) -> pa.Array:
    row_ids = shingle_sets.owners()
    offsets = lengths_to_offsets(words_per_sketch)
    bit_positions = shingle_sets.values.view(np.int64) % (
        64 * words_per_sketch[row_ids]
    )
    sketches = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        sketches, offsets[row_ids] + (bit_positions >> 6), 1 << (bit_positions & 63)
    )
    return RaggedArray(sketches, offsets).to_lists()


@dataclass(frozen=True)
class _SignatureEncoder:
    """Encodes signatures as a bucket id plus a 32-bit remainder. A hash collision only costs an extra comparison."""

    scheme: PartEnum
    width: int
    buckets: int

    def sign(self, texts: pa.Array) -> tuple[RaggedArray, Signatures]:
        shingle_sets = TokenizedTexts.of(texts).shingle_sets(self.width)
        signatures = self.scheme.signatures(shingle_sets)
        hashes, offsets = signatures.lists
        keys = ((hashes >> 32) * self.buckets >> 32 << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )
        return shingle_sets, signatures._replace(lists=RaggedArray(keys, offsets))

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the signatures of a partition's texts and pack them into arrays by bucket on each flush."""
        keys, nodes = [], []
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                _, signatures = self.sign(batch["text"][row_slice])
                keys.append(signatures.lists.values)
                nodes.append(
                    np.repeat(
                        batch["node"][row_slice].to_numpy()[signatures.sets],
                        signatures.lists.lengths(),
                    )
                )
                if sum(map(len, keys)) >= _SIGNATURES_PER_FLUSH:
                    yield self._parcels(np.concatenate(keys), np.concatenate(nodes))
                    keys, nodes = [], []
        if keys:
            yield self._parcels(np.concatenate(keys), np.concatenate(nodes))

    def _parcels(self, keys: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        """Pack signatures into one row per bucket and `is_shared` flag.

        Two occurrences are enough for a bucket to detect a shared signature. Any more are flagged as shared and routed
        elsewhere to avoid skew.
        """
        order = np.argsort(keys)
        is_shared = np.zeros(len(keys), bool)
        is_shared[order[2:]] = keys[order[2:]] == keys[order[:-2]]
        group_keys = keys >> 32 << 1 | is_shared
        order = np.argsort(group_keys, kind="stable")
        starts = find_run_starts(group_keys[order])
        offsets = np.append(starts, len(order))
        first_indices = order[starts]
        bucket = keys[first_indices] >> 32
        route = (
            bucket
            + is_shared[first_indices] * (nodes[first_indices] + keys[first_indices])
        ) % self.buckets
        return pa.record_batch(
            {
                "route": route.astype(np.int32),
                "bucket": bucket,
                "is_shared": is_shared[first_indices],
                "remainders": RaggedArray(
                    keys[order].astype(np.int32), offsets
                ).to_lists(),
                "nodes": RaggedArray(nodes[order], offsets).to_lists(),
            }
        )

    def describe(
        self, texts: pa.Array, shared_signatures: pa.Array
    ) -> tuple[pa.Array, np.ndarray, pa.Array, pa.Array]:
        """Return each text's rarest shared signatures, the fraction of its signatures unique to it, and its sketches."""
        shingle_sets, signatures = self.sign(texts)
        keys = signatures.lists.values
        row_ids = signatures.sets[signatures.lists.owners()]
        shared_keys, shared_counts = shared_signatures.flatten().flatten()
        counts = (
            shared_counts.take(pc.index_in(keys, shared_keys)).fill_null(1).to_numpy()
        )
        rarest_indices = np.concatenate(
            list(self.scheme.rarest(signatures, shingle_sets.lengths(), counts))
        )
        probe_indices = rarest_indices[counts[rarest_indices] > 1]
        novelty = np.bincount(row_ids, counts == 1) / np.bincount(row_ids)
        probes = RaggedArray.grouped(
            keys[probe_indices], row_ids[probe_indices], len(texts)
        ).to_lists()
        doublings = np.ceil(
            np.log2(np.maximum(shingle_sets.lengths() / (32 * _FINE_SKETCH_WORDS), 1))
        ).astype(np.int64)
        coarse_sizes = np.full(len(texts), SKETCH_WORDS)
        fine_sizes = _FINE_SKETCH_WORDS << doublings
        return (
            probes,
            novelty,
            _compute_sketches(shingle_sets, coarse_sizes),
            _compute_sketches(shingle_sets, fine_sizes),
        )


def _unpack_shared_signatures(parcels: pa.Table) -> pa.Table:
    lengths = pc.list_value_length(parcels["nodes"]).to_numpy()
    remainders, nodes = (
        pc.list_flatten(parcels[name]).to_numpy() for name in ("remainders", "nodes")
    )
    keys = np.repeat(parcels["bucket"].to_numpy() << 32, lengths) | remainders.view(
        np.uint32
    )
    is_shared = np.repeat(parcels["is_shared"].to_numpy(), lengths)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_shared[order[duplicate_indices]] = is_shared[order[duplicate_indices + 1]] = True
    return pa.table({"signature": keys[is_shared], "node": nodes[is_shared]})


def find_candidates(
    texts: DataFrame, scheme: PartEnum, shingle_width: int
) -> DataFrame:
    """Materialize the rows from `deduplicate_texts` whose signatures don't rule out a near-duplicate.

    Any two similar texts share at least one of their `probes`. `novelty` is low for texts that others were derived
    from. `sketch` and `fine_sketch` give lower bounds on the distance between two texts.
    """
    num_shingles = texts.agg(F.sum("size")).first()[0] or 0
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    encoder = _SignatureEncoder(
        scheme,
        shingle_width,
        buckets=num_partitions
        * (num_shingles // (num_partitions * _SIGNATURES_PER_BUCKET) + 1),
    )
    # Assign buckets round-robin. With so few of them, hash partitioning would give some tasks twice the average load.
    packed = (
        texts.select("node", "text")
        .mapInArrow(encoder.pack, _SIGNATURE_BATCH_SCHEMA)
        .repartitionById(num_partitions, "route")
    )
    shared_signatures = materialize(
        packed.groupBy("route").applyInArrow(
            _unpack_shared_signatures, "signature long, node long"
        )
    )

    with_counts = skew_join(
        shared_signatures, shared_signatures.groupBy("signature").count(), ["signature"]
    )
    signatures_by_text = with_counts.groupBy("node").agg(
        collect_list(struct("signature", "count")).alias("shared")
    )
    candidates = texts.join(signatures_by_text, "node").filter(
        size("shared") >= col("fewest_shared")
    )
    schema = "probes array<long>, novelty double, sketch array<long>, fine_sketch array<long>"
    with_probes = with_arrow_columns(
        candidates, [col("text"), col("shared")], encoder.describe, schema
    )
    filtered_candidates = with_probes.withColumn(
        "probes", array_distinct("probes")
    ).filter(size("probes") > 0)
    return materialize(filtered_candidates.drop("fewest_shared", "shared"))
