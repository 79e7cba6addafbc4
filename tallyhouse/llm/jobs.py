"""Jobs that run the operators on a corpus directory. Each reports on every row, replacing large outputs with hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32

from tallyhouse.llm.bpe import encode_and_decode
from tallyhouse.llm.decontamination import Decontaminator
from tallyhouse.llm.inputs import read_table, read_vocabulary
from tallyhouse.llm.jaccard import find_near_duplicate_groups
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.quality_classifier import (
    RuleEnsemble,
    fit_rule_ensemble,
    score_documents,
)
from tallyhouse.llm.quality_rules import apply_rules, calibrate_cutoffs
from tallyhouse.llm.sharding import shuffle_into_shards
from tallyhouse.llm.text_counts import with_text_counts
from tallyhouse.llm.url_filters import UrlRule, apply_url_rules
from tallyhouse.sources.scratch import materialize

SITE_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Gambling, drug and adult spam, and URLs with no prose content.
BLOCKLIST = (
    *(
        UrlRule("block", f"*{word}*")
        for word in ("casino", "jackpot", "poker", "viagra", "porn", "xxx")
    ),
    *(
        UrlRule("block", f"{prefix}{word}[.-]*")
        for word in ("adult", "bets", "pills")
        for prefix in ("", "*-")
    ),
    *(
        UrlRule("block", "*", f"/{page}")
        for page in ("wp-admin/", "wp-login.php", "cart/", "checkout/")
    ),
    *(
        UrlRule("block", "*", f"*.{suffix}$")
        for suffix in ("exe", "zip", "jpg", "png", "gif", "mp[34]", "css", "js")
    ),
    UrlRule("block", "*", "*[?&]sessionid="),
)


def is_held_out() -> Column:
    """Return a predicate for the holdout set, the third of the documents excluded from classifier training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Train the quality classifier on the labels outside the holdout set."""
    return fit_rule_ensemble(documents, labels.filter(~is_held_out()))


def group_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at Jaccard similarity >= 0.8."""
    return find_near_duplicate_groups(read_table(spark, source, "documents"))


def shard_documents(spark: SparkSession, source: str, shards: int = 8) -> DataFrame:
    """Shuffle documents uniformly into shards and return each one's position, post-shuffle size and checksum."""
    sharded = shuffle_into_shards(
        read_table(spark, source, "documents").select("doc_id", "text"), shards
    )
    return sharded.selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def tokenize_documents(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with hashes of the token ids and the decoded text."""
    return encode_and_decode(
        read_table(spark, source, "documents"), read_vocabulary(tokenizers)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def find_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    marked = Decontaminator(read_table(spark, source, "benchmark")).mark(
        read_table(spark, source, "documents")
    )
    return marked.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def check_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rule and its language's calibrated cutoffs."""
    documents = read_table(spark, source, "documents").select("doc_id", "lang", "text")
    counts = materialize(with_text_counts(documents).drop("text"))
    results = apply_rules(
        counts,
        calibrate_cutoffs(counts, read_table(spark, source, "labels"), "lang"),
        "lang",
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.selectExpr(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def classify_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_table(spark, source, "documents")
    scored = score_documents(
        documents, fit_quality_model(documents, read_table(spark, source, "labels"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def find_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses detected in each document and their most restrictive category."""
    detected = scan_licenses(read_table(spark, source, "documents"))
    return detected.withColumn("licenses", array_join("licenses", ","))


def filter_page_urls(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's verdict from the longest site rule matching its raw URL, falling back to the blocklist."""
    screened = apply_url_rules(
        read_table(spark, source, "pages").select("page_id", "url"), BLOCKLIST
    )
    results = apply_url_rules(
        screened.selectExpr("page_id", "url", "verdict AS fallback"),
        SITE_RULES,
        canonical=False,
    )
    return results.selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "if(rule IS NULL, fallback, verdict) AS verdict",
    )
