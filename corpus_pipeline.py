"""Convert raw documents to training token ids: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing `labels` and
`benchmark`. All stages except the last are row filters that preserve the input schema and accept empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyhouse.llm.bpe import encode_texts
from tallyhouse.llm.decontamination import Decontaminator
from tallyhouse.llm.inputs import read_table, read_vocabulary
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.jobs import fit_quality_model
from tallyhouse.llm.quality_classifier import score_documents
from tallyhouse.llm.quality_rules import apply_rules, calibrate_cutoffs
from tallyhouse.llm.text_counts import with_text_counts
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import TableStore


def keep_classified_good(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a quality score below 0.5. Null text is scored as empty; duplicates get the same score."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored = score_documents(docs.select("text", struct("*").alias("document")), model)
    return scored.filter("predicted = 1").select("document.*")


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rule (including null or empty text) or the per-language cutoffs."""
    packed = docs.select("doc_id", "lang", "text", struct("*").alias("document"))
    text_counts = materialize(with_text_counts(packed).drop("text"))
    calibration = calibrate_cutoffs(
        text_counts, read_table(spark, sf_dir, "labels"), "lang"
    )
    return (
        apply_rules(text_counts, calibration, "lang")
        .filter("kept")
        .select("document.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with each group's lowest id. Texts with no words are exempt."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item. Null text is kept."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens` and `token_ids`. Null or empty text yields no tokens."""
    encoded = encode_texts(docs, read_vocabulary())
    return encoded.selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_classified_good),
    ("quality_rules", keep_within_rules),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table, writing each stage's output as Parquet under the stage name.

    Output goes to `target`, where an interrupted run resumes after its last completed stage, or by default to the
    cluster's shared directory. A stage's intermediate tables are released as soon as its output is written.
    """
    store = TableStore(spark, target)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        with scratch_scope(spark):
            docs = store.ensure(name, partial(stage, spark, docs, sf_dir))
    return docs
