"""Tests that shards have exact sizes, contain every row exactly once, and are uniformly shuffled."""

from collections import Counter
from math import comb
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.errors import TableExistsError
from tallyhouse.llm.sharding import (
    CommunicationMatrix,
    sample_multivariate_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, with_extra_columns
from tests.support import (
    assert_same_rows,
    get_partition_sizes,
    get_physical_plan,
    table,
)


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([3, 0, 5, 2])
    num_trials = 12_000
    observed = Counter(
        tuple(sample_multivariate_hypergeometric(rng, population, 4))
        for _ in range(num_trials)
    )
    expected = {
        counts: num_trials * np.prod(list(map(comb, population, counts))) / comb(10, 4)
        for counts in observed
    }
    assert sum(expected.values()) == pytest.approx(num_trials)
    # The 99.9th percentile of the chi-square distribution with 10 degrees of freedom.
    assert (
        sum((observed[counts] - mean) ** 2 / mean for counts, mean in expected.items())
        < 29.6
    )


def test_independently_computed_matrix_rows_match_marginals_at_trillion_row_scale():
    source_sizes = np.array([3, 0, 10**12, 7 * 10**11, 1, 3 * 10**11 - 4])
    target_sizes = np.full(50, source_sizes.sum() // 50)
    matrix = np.array(
        [
            CommunicationMatrix(source_sizes, target_sizes, seed=5).row(source)
            for source in range(len(source_sizes))
        ]
    )
    assert (
        matrix.min() >= 0
        and (matrix.sum(axis=1) == source_sizes).all()
        and (matrix.sum(axis=0) == target_sizes).all()
    )


@pytest.mark.parametrize(
    ("rows", "shards"), [(0, 3), (2, 5), (1_003, 8), (500, 1), (1_000, 3)]
)
def test_shard_sizes_differ_by_at_most_one_and_slots_are_contiguous(
    spark, rows, shards
):
    sharded_rows = shuffle_into_shards(
        spark.range(rows, numPartitions=5), shards
    ).collect()
    assert sorted(row.id for row in sharded_rows) == list(range(rows))
    assert sorted((row.slot, row.shard) for row in sharded_rows) == [
        divmod(i, shards) for i in range(rows)
    ]


def test_input_is_uniformly_distributed_across_shards_and_slots(spark):
    def collect_assignments(seed):
        return sorted(
            shuffle_into_shards(spark.range(8_000, numPartitions=4), 2, seed).collect()
        )

    assignments = collect_assignments(seed=1)
    cell_counts = Counter(
        (row.id // 500, row.shard, row.slot // 500) for row in assignments
    )
    # The 0.1th and 99.9th percentiles of the chi-square distribution with 225 degrees of freedom.
    assert (
        165 < sum((count - 31.25) ** 2 / 31.25 for count in cell_counts.values()) < 296
    )
    assert assignments == collect_assignments(seed=1) != collect_assignments(seed=2)


def test_edge_case_and_duplicate_rows_are_preserved_and_balanced_in_one_shuffle(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (1, "x" * 2_000_000),
        *[(5, "same")] * 791,
    ]
    documents_df = with_extra_columns(
        table(spark, "doc_id long, text string", rows),
        "source",
        "position",
        "target",
        "lot",
    )
    sharded_df = shuffle_into_shards(
        with_extra_columns(documents_df, "shard", "SLOT"), 2
    )
    assert sharded_df.columns == [*documents_df.columns, "shard", "slot"]
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    assert_same_rows(
        sharded_df.select("doc_id", "text", "source"), [(*row, "extra") for row in rows]
    )
    assert get_partition_sizes(sharded_df) == [100] * 8


def test_shard_files_are_written_in_slot_order(spark, target):
    documents_df = create_documents_df(spark, map(str, range(100)))
    write_shards(documents_df, target, shards=2)
    files = sorted(Path(target, "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(50))
    with pytest.raises(TableExistsError):
        write_shards(documents_df, target, shards=2)
