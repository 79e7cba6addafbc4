"""Readers for the tokenizer vocabulary and the corpus tables, stored as `<table>.parquet` in a corpus directory.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark` (item_id, text) and `pages`
(page_id, url).
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.bpe import Vocabulary
from tallyhouse.sources.files import join_path

VOCABULARY_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(join_path(source, f"{table_name}.parquet"))


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )
