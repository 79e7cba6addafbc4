"""Near-duplicate text linking and connected components, without comparing or enumerating all pairs."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    length,
    lit,
    min_by,
    overlay,
    sequence,
    sha2,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.operators.sizing import prepare_for_reuse
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.scratch import materialize


def find_single_edit_links(
    texts_df: DataFrame, node_column: str, text_column: str
) -> DataFrame:
    """Return edges (`node`, `neighbor`) between distinct texts with the same connectivity as the edit-distance-1 graph.

    Each text's blocking keys are the text itself and all of its single-character deletions. A deletion that equals
    another text indicates one insertion; equal deletions at the same position indicate one substitution. Each block
    member gets one edge, to a hub in that block. A block holds at most one text per character and position, regardless
    of the input size.
    """
    position = col("position")
    variants_df = texts_df.withColumn(
        "position", explode(sequence(lit(0), length(text_column)))
    )
    blocking_key = when(position == 0, col(text_column)).otherwise(
        overlay(text_column, lit(""), position, 1)
    )
    blocks_df = variants_df.select(
        col(node_column).alias("node"),
        position,
        unhex(sha2(blocking_key, 256)).alias("file"),
    )
    hub = coalesce(
        F.min(when(position == 0, col("node"))).over(Window.partitionBy("file")),
        F.min("node").over(Window.partitionBy("file", "position")),
    )
    return blocks_df.select("node", hub.alias("neighbor")).filter("node != neighbor")


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabeled nodes unchanged."""
    joined_df = skew_join(df, labels_df.toDF(column, "_label"), [column], "left")
    return joined_df.withColumn(column, coalesce("_label", column)).drop("_label")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each linked `node` with its `component`, identified by a representative node from that component.

    Uses randomized contraction: each iteration merges every node into its first neighbor in a new pseudo-random order.
    This shrinks every component by a constant fraction, so even a long chain needs only a logarithmic number of
    progressively cheaper iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Each iteration is materialized to the shared scratch directory.

    On alternate iterations a node can't select itself, so all spokes of a hub select the same node and merge at once.
    """
    edges_df = materialize(
        edges_df.select("node", "neighbor").filter("node != neighbor")
    )
    mappings = []
    for seed in count():
        if edges_df.isEmpty():
            break
        endpoints = array("node", "neighbor")
        node_if_lower_hash = when(
            xxhash64(lit(seed), "node") < xxhash64(lit(seed), "neighbor"), col("node")
        )
        node_if_opposite = when(col("end") == col("neighbor"), col("node"))
        candidate = coalesce(
            node_if_opposite if seed % 2 else node_if_lower_hash, "neighbor"
        )
        candidates_df = (
            edges_df.withColumn("end", explode(endpoints))
            .select("end", candidate)
            .toDF("node", "offer")
        )
        mapping_df = candidates_df.groupBy("node").agg(
            min_by("offer", xxhash64(lit(seed), "offer")).alias("component")
        )
        mappings.append(materialize(mapping_df))
        edges_df = _relabel(
            _relabel(edges_df, "node", mappings[-1]), "neighbor", mappings[-1]
        ).filter("node != neighbor")
        edges_df = materialize(
            edges_df.select(array_min(endpoints), array_max(endpoints))
            .toDF("node", "neighbor")
            .distinct()
        )

    components_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    while mappings:
        components_df = prepare_for_reuse(
            _relabel(mappings.pop(), "component", components_df)
        )
    return components_df
