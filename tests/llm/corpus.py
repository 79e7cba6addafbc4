"""Helpers for building and reading small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One  two\nTHREE",
    "ÄÖ äö\u00a0x\u2028y\x85z\x1c\x00 😀",
    "a" * 5_000,
]


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate random words that are unlikely to collide."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 9)))
        for _ in range(num_words)
    ]


def replace_random_words(
    words: Sequence[str], seed: object, num_edits: int
) -> list[str]:
    """Return a copy of `words` with up to `num_edits` random positions replaced."""
    edited_words = list(words)
    rng = random.Random(str(seed))
    for replacement in generate_words(("edit", seed), num_edits):
        edited_words[rng.randrange(len(edited_words))] = replacement
    return edited_words


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts), num_partitions)


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the named columns, a column with a dot in its name, and a map column that can't be hashed or sorted."""
    extra_columns = {name: lit("extra") for name in (*column_names, "dotted.name")}
    return df.withColumns(extra_columns).withColumn(
        "mapping", create_map(lit(1), lit(2))
    )


def read_corpus_table(corpus_dir: Path | str, name: str) -> list[dict]:
    """Read a table from a corpus directory as a list of dicts."""
    return pq.read_table(Path(corpus_dir) / f"{name}.parquet").to_pylist()


def run_sql(corpus_dir: Path | str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB against the tables in a corpus directory."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{Path(corpus_dir) / name}.parquet'"
        )
    return connection.sql(sql)
