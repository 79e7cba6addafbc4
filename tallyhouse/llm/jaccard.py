"""Exact Jaccard similarity self-join on word shingles, and near-duplicate grouping built on it.

Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set holds its distinct sequences of
`width` words, or a single shingle of all its words if it has fewer. A null or blank text has an empty set and matches
nothing, not even its exact duplicates. Texts are never truncated. The similarity threshold is inclusive.

Texts are deduplicated first. PartEnum signatures then generate candidate pairs, which are verified on the actual words.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.columns import column, unique_column_name, with_arrow_columns
from tallyhouse.llm.partenum import PartEnum
from tallyhouse.llm.signature_index import (
    SKETCH_WORDS,
    deduplicate_texts,
    find_candidates,
    text_digest,
)
from tallyhouse.operators.linking import connected_components
from tallyhouse.operators.sizing import prepare_for_reuse
from tallyhouse.operators.skew import skew_join
from tallyhouse.session import NumericSetting, changed_settings
from tallyhouse.sources.scratch import materialize

# Texts that share a signature are compared in tiles. This is the approximate maximum number of texts per tile side.
TEXTS_PER_TILE = NumericSetting("spark.tallyhouse.jaccard.tileTexts", 2048)

_NUM_CANDIDATE_CENTERS = 2
# Unconnected texts are first compared with this many texts per signature. The sample grows by this factor each round.
_EXPANSION_FACTOR = 64


class JaccardJoinResult(NamedTuple):
    """`links` holds every similar pair of distinct texts, each identified by the smallest id among its duplicates.

    `members` maps every document to that `class_id`.
    """

    links: DataFrame
    members: DataFrame


@contextmanager
def _index_documents(
    documents: DataFrame, scheme: PartEnum, width: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield distinct texts and candidates. Within the block, shuffle files are deleted once a table is materialized."""
    with changed_settings(
        documents.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        texts = deduplicate_texts(documents, scheme, width)
        yield texts, find_candidates(texts, scheme, width)


def _select_id_and_text(documents: DataFrame, key: str, text: str) -> DataFrame:
    return documents.select(column(key).alias("id"), column(text).alias("text"))


def _explode_postings(suspects: DataFrame, *columns: Column | str) -> DataFrame:
    return suspects.select(explode("probes").alias("signature"), "node", *columns)


def _pair_with_centers(suspects: DataFrame) -> DataFrame:
    """Pair each text with its most likely matches: the lowest-novelty texts that share a signature with it."""
    # The hash breaks ties consistently across signatures.
    rank = shiftleft((col("novelty") * 1e6).cast("long"), 32) + shiftrightunsigned(
        xxhash64("node"), 32
    )
    postings = _explode_postings(suspects, rank.alias("rank"))
    centers = postings.groupBy("signature").agg(
        F.min("rank").alias("best"), min_by("node", "rank").alias("neighbor")
    )
    pairs = skew_join(postings, centers, ["signature"]).filter("node != neighbor")
    best = F.slice(
        sort_array(collect_set(struct("best", "neighbor"))), 1, _NUM_CANDIDATE_CENTERS
    )
    return (
        pairs.groupBy("node")
        .agg(best.alias("best"))
        .select("node", explode("best.neighbor").alias("neighbor"))
    )


def _find_cross_component_postings(postings: DataFrame) -> DataFrame:
    """Materialize the postings of signatures that span multiple components.

    Adds each signature's `largest` component, text count (`holders`) and count outside that component (`outsiders`).
    """
    signature_stats = (
        postings.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            F.sum("count").alias("holders"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    return materialize(
        skew_join(postings, signature_stats.filter("outsiders > 0"), ["signature"])
    )


def _is_within_tolerance(
    distance: Column, total_size: Column, scheme: PartEnum
) -> Column:
    return (
        distance * scheme.tolerance.denominator
        <= total_size * scheme.tolerance.numerator
    )


def _find_cross_component_pairs(
    postings: DataFrame, scheme: PartEnum, sample_limit: int | None = None
) -> DataFrame:
    """Return cross-component pairs that share a signature and pass the size and sketch filters.

    Only texts outside a signature's largest component probe for matches. They are compared with a sample of about
    `sample_limit` texts with that signature, or with all of them if the limit is None or not exceeded.
    """
    tile_size = TEXTS_PER_TILE.of(postings.sparkSession)
    sample_size = least("holders", lit(sample_limit))
    is_sampled = shiftrightunsigned(xxhash64("node"), 32) / (
        1 << 32
    ) < sample_size / col("holders")
    members = postings.withColumns(
        {
            "rows": ceil(col("outsiders") / tile_size),
            "columns": ceil(sample_size / tile_size),
        }
    )
    # The join reads the sketches once per pair, which is far cheaper from columns than from an array.
    members = members.withColumns(
        {f"word{word}": col("sketch")[word] for word in range(SKETCH_WORDS)}
    )

    def assign_tiles(
        texts: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        bucketed = texts.withColumn(hash_axis, pmod(xxhash64("node"), hash_axis))
        return bucketed.withColumn(
            replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
        )

    probe_df = assign_tiles(
        members.filter("component != largest"), "rows", "columns"
    ).alias("a")
    sampled_df = assign_tiles(members.filter(is_sampled), "columns", "rows").alias("b")
    hamming_sql = " + ".join(
        f"bit_count(a.word{word} ^ b.word{word})" for word in range(SKETCH_WORDS)
    )
    distance = expr(f"greatest({hamming_sql}, abs(a.size - b.size))")
    is_candidate = _is_within_tolerance(distance, expr("a.size + b.size"), scheme)
    pairs = probe_df.join(sampled_df, ["signature", "rows", "columns"])
    pairs = pairs.filter(
        expr("b.component = b.largest OR a.component < b.component") & is_candidate
    )
    # If a later round will revisit the signature, the nearest neighbor in each component is enough for this round.
    required_neighbor = when(
        col("a.holders") <= coalesce(lit(sample_limit), "a.holders"), col("b.node")
    )
    grouped = pairs.groupBy(
        "a.node",
        "a.component",
        col("b.component").alias("other_component"),
        required_neighbor,
    )
    nearest = grouped.agg(min_by("b.node", distance).alias("neighbor"))
    return nearest.select("node", "neighbor", "component", "other_component")


def _filter_by_fine_sketch(
    pairs: DataFrame, suspects: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Prune candidate pairs by the Hamming distance between their fine sketches.

    Among variants of one text, the number of pairs just below the threshold grows quadratically. This filter drops
    them before the full texts are joined in.
    """
    sketches = suspects.select("node", "size", "fine_sketch")
    with_node_sketch = skew_join(materialize(pairs), sketches, ["node"])
    joined = skew_join(
        with_node_sketch,
        sketches.toDF("neighbor", "other_size", "other_sketch"),
        ["neighbor"],
    )
    # XOR-fold the longer sketch to the length of the shorter one.
    words = concat("fine_sketch", "other_sketch")
    length = least(size("fine_sketch"), size("other_sketch"))
    xor_words = aggregate(
        sequence(length + 1, size(words), length),
        F.slice(words, 1, length),
        lambda acc, start: zip_with(
            acc, F.slice(words, start, length), lambda a, b: a.bitwiseXOR(b)
        ),
    )
    distance = aggregate(
        xor_words, lit(0).cast("long"), lambda acc, word: acc + bit_count(word)
    )
    return joined.filter(
        _is_within_tolerance(distance, col("size") + col("other_size"), scheme)
    ).select(*pairs.columns)


def _verify(
    pairs: DataFrame, suspects: DataFrame, scheme: PartEnum, width: int
) -> DataFrame:
    """Return the pairs that meet the threshold, with their exact `jaccard` similarity."""

    def extract_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(width, len(words)))),
                strict=False,
            )
        )

    def compute_overlap(texts: pa.Array, other_texts: pa.Array) -> np.ndarray:
        cached_shingles = lru_cache(maxsize=2)(extract_shingles)
        sets, other_sets = (
            map(cached_shingles, side.cast(pa.binary()).to_pylist())
            for side in (texts, other_texts)
        )
        return np.array(
            [
                (len(a & b), len(a) + len(b))
                for a, b in zip(sets, other_sets, strict=True)
            ]
        ).T

    texts = suspects.select("node", "text")
    joined = skew_join(
        skew_join(materialize(pairs), texts, ["node"]),
        texts.toDF("neighbor", "other"),
        ["neighbor"],
    )
    overlaps = with_arrow_columns(
        joined, [col("text"), col("other")], compute_overlap, "common long, total long"
    )
    intersection = col("common")
    union = col("total") - col("common")
    similar = overlaps.filter(
        intersection * scheme.threshold.denominator
        >= union * scheme.threshold.numerator
    )
    return similar.select(*pairs.columns, (intersection / union).alias("jaccard"))


def _map_nodes_to_components(
    df: DataFrame, name: str, components: DataFrame
) -> DataFrame:
    """Replace the node ids in column `name` with component ids. Unmatched nodes keep their own id."""
    joined = skew_join(df, components.toDF(name, "merged"), [name], "left")
    return joined.withColumn(name, coalesce("merged", name)).drop("merged")


def _find_components(suspects: DataFrame, scheme: PartEnum, width: int) -> DataFrame:
    """Assign each candidate a `component`. High-degree texts connect early, so their redundant edges are skipped."""
    initial_components = connected_components(
        _verify(_pair_with_centers(suspects), suspects, scheme, width)
    )
    singletons = suspects.drop("text", "fine_sketch").withColumn(
        "component", col("node")
    )
    assigned = materialize(
        _map_nodes_to_components(singletons, "component", initial_components)
    )
    members = assigned.select("node", "first_id", "digest", "component")
    postings = _explode_postings(assigned, "component", "size", "sketch")
    sample_limit = _EXPANSION_FACTOR
    while not postings.isEmpty():
        cross_postings = _find_cross_component_postings(postings)
        pairs = _filter_by_fine_sketch(
            _find_cross_component_pairs(cross_postings, scheme, sample_limit),
            suspects,
            scheme,
        )
        edges = _verify(pairs, suspects, scheme, width)
        merged = connected_components(
            edges.select("component", "other_component").toDF("node", "neighbor")
        )
        remaining = cross_postings.filter(col("holders") > sample_limit).select(
            *postings.columns
        )
        members, postings = (
            prepare_for_reuse(_map_nodes_to_components(df, "component", merged))
            for df in (members, remaining)
        )
        sample_limit *= _EXPANSION_FACTOR
    return members


def _group_similar_texts(
    documents: DataFrame, scheme: PartEnum, width: int
) -> DataFrame:
    """Return each distinct text's `digest`, `size` and `leader` (its group's smallest id and that text's digest)."""
    composite_key = struct(col("first_id").alias("id"), "digest")
    with _index_documents(documents, scheme, width) as (texts, candidates):
        members = _find_components(candidates, scheme, width).select(
            "node", "component", composite_key.alias("leader")
        )
        min_key = F.min(struct(isnull("leader.id"), "leader"))["leader"]
        leaders = materialize(members.groupBy("component").agg(min_key.alias("leader")))
        with_leader = skew_join(members.drop("leader"), leaders, ["component"])
    return texts.join(with_leader, "node", "left").select(
        "digest", "size", coalesce("leader", composite_key).alias("leader")
    )


def _join_text_metadata(documents: DataFrame, texts: DataFrame) -> DataFrame:
    digests = materialize(
        documents.select("id", text_digest(col("text")).alias("digest"))
    )
    return skew_join(digests, texts, ["digest"])


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> JaccardJoinResult:
    """Return all similar pairs (`left_id`, `right_id`, `jaccard`) and one membership row per input row.

    The number of pairs is quadratic in the size of a near-duplicate group. `find_near_duplicate_groups` avoids
    computing most of them.
    """
    scheme = PartEnum(threshold)
    documents = _select_id_and_text(documents, key, text)
    with _index_documents(documents, scheme, width) as (texts, candidates):
        cross_postings = _find_cross_component_postings(
            _explode_postings(
                candidates, col("node").alias("component"), "size", "sketch"
            )
        )
        pairs = _filter_by_fine_sketch(
            _find_cross_component_pairs(cross_postings, scheme), candidates, scheme
        )
        links = materialize(_verify(pairs, candidates, scheme, width))
    for endpoint in ("node", "neighbor"):
        links = skew_join(
            links,
            texts.select("node", "first_id").toDF(endpoint, f"{endpoint}_id"),
            [endpoint],
        )
    sorted_ids = array_sort(array("node_id", "neighbor_id"))
    class_id = when(col("size") > 0, col("first_id")).otherwise(col("id"))
    members = _join_text_metadata(documents, texts.select("digest", "size", "first_id"))
    return JaccardJoinResult(
        links.select(
            sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
        ),
        members.select(
            col("id").alias(key),
            col("size").alias("n_shingles"),
            class_id.alias("class_id"),
        ),
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's key, `n_shingles` and `component_id`, the smallest key in its connected component.

    Each text is compared with two likely group centers, then with growing samples of candidates, and finally with all
    candidates it is not yet connected to. The groups are exact, but most edges within them are never enumerated.

    Keys only label the groups: duplicate keys do not link rows, and a null key is used only if the group has no other.
    """
    documents = _select_id_and_text(documents, key, text)
    members = _join_text_metadata(
        documents, _group_similar_texts(documents, PartEnum(threshold), width)
    )
    component = when(col("size") > 0, col("leader.id")).otherwise(col("id"))
    return members.select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        component.alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest key in each group, as defined by `find_near_duplicate_groups`.

    Rows with the same key and text count as one document, and an arbitrary one of them is kept.
    """
    texts = _group_similar_texts(
        _select_id_and_text(documents, key, text), PartEnum(threshold), width
    )
    join_col = unique_column_name(documents, "identity")
    flag_col = unique_column_name(documents, "leads")
    composite_key = struct(
        column(key).alias("id"), text_digest(column(text)).alias("digest")
    )
    leaders = texts.filter("digest = leader.digest").select(
        col("leader").alias(join_col), lit(True).alias(flag_col)
    )
    flagged = (
        documents.withColumn(join_col, composite_key)
        .dropDuplicates([join_col])
        .join(leaders, join_col, "left")
    )
    is_blank = ~coalesce(column(text), lit("")).rlike(r"\S")
    return flagged.filter(col(flag_col) | is_blank).select(
        *map(column, documents.columns)
    )
