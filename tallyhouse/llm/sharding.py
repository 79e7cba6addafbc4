"""Shuffle a DataFrame uniformly at random into shards of exact sizes, using a single exchange of the rows.

Follows Gustedt, "Efficient sampling of random permutations" (2008). The number of rows that each source partition sends
to each target is sampled from its exact distribution under a uniform shuffle. Each source then permutes its rows and
distributes them according to those counts, and each target permutes the rows it receives.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.llm.columns import column, with_arrow_columns
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import pending_folder

# The low bits of `monotonically_increasing_id` hold the row's position within its partition.
_POSITION_MASK = (1 << 33) - 1


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, num_draws: int
) -> np.ndarray:
    """Return an exact multivariate hypergeometric sample: category counts for `num_draws` draws without replacement.

    NumPy's sampler is limited to a billion items. This one selects every item with equal probability, then corrects any
    surplus or shortfall the same way until the total is exact. No step favors an item, so all subsets are equally likely.
    """
    sampled = np.zeros_like(category_sizes)
    while shortfall := num_draws - int(sampled.sum()):
        pool = category_sizes - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


@dataclass
class CommunicationMatrix:
    """A random matrix of row counts sent from each source partition to each target, with the given marginal totals.

    The full matrix is never held in memory. Each task derives its own row by bisecting the sources, with one seeded
    sample per level.
    """

    source_sizes: np.ndarray
    target_sizes: np.ndarray
    seed: int
    _last_row: dict[int, np.ndarray] = field(default_factory=dict)

    def row(self, source: int) -> np.ndarray:
        """Return the number of rows that a source partition sends to each target."""
        low = 0
        high = len(self.source_sizes)
        counts = self.target_sizes
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_counts = sample_multivariate_hypergeometric(
                rng, counts, int(self.source_sizes[low:middle].sum())
            )
            low, high, counts = (
                (low, middle, lower_counts)
                if source < middle
                else (middle, high, counts - lower_counts)
            )
        return counts

    def targets(self, sources: pa.Array, positions: pa.Array) -> tuple[np.ndarray]:
        """Return each row's target partition, given its source partition and its position there."""
        sources = sources.to_numpy()
        positions = positions.to_numpy()
        targets = np.empty(len(sources), np.int32)
        for source in np.unique(sources).tolist():
            if source not in self._last_row:
                self._last_row = {source: np.cumsum(self.row(source))}
            source_mask = sources == source
            targets[source_mask] = np.searchsorted(
                self._last_row[source], positions[source_mask], side="right"
            )
        return (targets,)


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a `shard` and a consecutive, zero-based `slot` within it, with all permutations equally likely.

    Shard sizes differ by at most one row, with the larger shards first. Each shard consists of slot ranges built by
    separate tasks, so it need not fit on one machine. Assignment is independent of row contents, so null, empty, long
    and duplicate rows need no special handling. Empty input produces empty output. All columns are preserved, except
    that existing `shard` and `slot` columns are replaced.

    The locally permuted rows are materialized first, so task retries are deterministic. The result is reproducible for
    the same seed and input partitions.
    """
    if shards < 1 or seed < 0:
        raise ValueError(
            "there must be at least one shard, and the seed can't be negative"
        )
    data_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    temp_cols = [f"field{index}" for index in range(len(data_cols))]
    renamed = df.select(*map(column, data_cols)).toDF(*temp_cols)
    with_sort_key = renamed.withColumn(
        "lot", xxhash64(lit(seed), monotonically_increasing_id())
    )
    position_cols = {
        "source": spark_partition_id(),
        "position": monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
    }
    permuted = materialize(
        with_sort_key.sortWithinPartitions("lot").drop("lot").withColumns(position_cols)
    )

    counts = dict(permuted.groupBy("source").count().collect())
    source_sizes = np.array(
        [counts.get(source, 0) for source in range(max(counts, default=0) + 1)]
    )
    partitions_per_shard = -(
        -max(get_shuffle_partitions(df.sparkSession), len(counts)) // shards
    )
    base_size, remainder = divmod(int(source_sizes.sum()), shards)
    shard_sizes = base_size + (np.arange(shards) < remainder)
    target_sizes = np.diff(
        np.outer(shard_sizes, np.arange(partitions_per_shard + 1))
        // partitions_per_shard
    ).ravel()
    matrix = CommunicationMatrix(source_sizes, target_sizes, seed)
    assigned = with_arrow_columns(
        permuted, [col("source"), col("position")], matrix.targets, "target int"
    )

    shard_sql = f"target DIV {partitions_per_shard}"
    first_slot = expr(
        f"({base_size}L + int({shard_sql} < {remainder})) * (target % {partitions_per_shard}) DIV {partitions_per_shard}"
    )
    random_order_window = Window.partitionBy("target").orderBy(
        xxhash64(lit(seed), *position_cols), *position_cols
    )
    slot = first_slot + row_number().over(random_order_window) - 1
    repartitioned = assigned.repartitionById(shards * partitions_per_shard, "target")
    return repartitioned.select(*temp_cols, expr(shard_sql).cast("int"), slot).toDF(
        *data_cols, "shard", "slot"
    )


def write_shards(df: DataFrame, output_path: str, shards: int, seed: int = 0) -> None:
    """Shuffle a DataFrame and write it to new directories `shard=0`, `shard=1`, ..., with files in slot order."""
    with scratch_scope(df.sparkSession), pending_folder(
        df.sparkSession, output_path
    ) as staging_path:
        shuffled = shuffle_into_shards(df, shards, seed)
        shuffled.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(staging_path)
