"""End-to-end tests that run the jobs and the pipeline on corpus directories."""

import os
import zlib
from hashlib import sha256
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.cli import main
from tallyhouse.crosscheck import get_crosscheck_sql
from tallyhouse.jobs import discover_jobs
from tallyhouse.llm import jobs
from tallyhouse.llm.bpe import decode_tokens
from tallyhouse.llm.inputs import VOCABULARY_FILE, read_table, read_vocabulary
from tallyhouse.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_words,
    run_sql,
    read_corpus_table,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_file_mtimes, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


@pytest.mark.parametrize("job", [jobs.group_near_duplicates, jobs.find_contamination])
def test_job_matches_crosscheck_sql(spark, realistic, job):
    result_df = job(spark, realistic)
    expected = run_sql(realistic, get_crosscheck_sql(job))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_sharding_preserves_source_texts(spark, realistic):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_corpus_table(realistic, "documents")
    }
    sharded_rows = jobs.shard_documents(spark, realistic).collect()
    assert {row[:3] for row in sharded_rows} == {
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert sorted((row.slot, row.shard) for row in sharded_rows) == [
        divmod(i, 8) for i in range(len(texts))
    ]


def test_token_digests_match_reference_tokenizer(spark, realistic):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE)
    )

    def compute_expected_digests(row):
        token_ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        digest_inputs = ",".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        return (
            row["doc_id"],
            len(token_ids),
            *(sha256(text.encode()).hexdigest() for text in digest_inputs),
        )

    assert_same_rows(
        jobs.tokenize_documents(spark, realistic),
        map(compute_expected_digests, read_corpus_table(realistic, "documents")),
    )


def _write_corpus(
    spark, corpus_dir: Path, documents: list, labels: list, benchmark: list
) -> str:
    extra_columns = "document", "score", "predicted", "n_words", "kept", "token_ids"
    with_extra_columns(
        table(spark, DOCUMENTS_SCHEMA, documents), *extra_columns
    ).write.parquet(str(corpus_dir / "documents.parquet"))
    table(spark, "doc_id long, quality int", labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    table(spark, "item_id long, text string", benchmark).write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path):
    clean_docs = {
        i: " ".join(generate_words(i, 100 + i if i else 50_000)) for i in range(150)
    }
    low_quality_docs = {
        200 + i: "$$$ ".join(generate_words(("junk", i), 100)) for i in range(40)
    }
    short_docs = dict(enumerate(EDGE_CASE_TEXTS, start=300))
    duplicate_docs = {
        400: clean_docs[1],
        401: " ".join(replace_random_words(clean_docs[2].split(), 0, 1)),
    }
    benchmark_text = " ".join(generate_words("item", 30))
    texts = (
        clean_docs
        | low_quality_docs
        | short_docs
        | duplicate_docs
        | {500: " ".join([*generate_words("leak", 200), benchmark_text])}
    )
    rows = [
        (doc_id, text, None if doc_id % 50 == 0 else "en")
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id not in low_quality_docs))
        for doc_id in (*clean_docs, *short_docs, *list(low_quality_docs)[::2])
    ]
    corpus_dir = _write_corpus(
        spark, tmp_path, [*rows, rows[3]], labels, [(1, benchmark_text)]
    )

    documents_df = read_table(spark, corpus_dir, "documents")
    remaining_ids = set(texts)
    for (_, stage), expected_dropped in zip(
        corpus_pipeline.PIPELINE_STAGES[:-1],
        (low_quality_docs, short_docs, duplicate_docs, [500]),
        strict=True,
    ):
        filtered_df = materialize(stage(spark, documents_df, corpus_dir))
        remaining_ids -= set(expected_dropped)
        assert (
            filtered_df.dtypes == documents_df.dtypes
            and {row.doc_id for row in filtered_df.select("doc_id").collect()}
            == remaining_ids
        )
        documents_df = filtered_df
    decoded_df = decode_tokens(
        corpus_pipeline.encode(spark, documents_df, corpus_dir), read_vocabulary()
    )
    assert_same_rows(decoded_df.select("doc_id", "decoded"), clean_docs.items())


def test_pipeline_handles_empty_corpus_and_skips_completed_stages(
    spark, tmp_path, target
):
    corpus_dir = _write_corpus(spark, tmp_path, [], [], [])
    tokens_df = corpus_pipeline.run(spark, corpus_dir, target)
    assert (
        tokens_df.columns == ["doc_id", "n_tokens", "token_ids"] and tokens_df.isEmpty()
    )
    mtimes_before = get_file_mtimes(target)
    assert (
        corpus_pipeline.run(spark, corpus_dir, target).isEmpty()
        and get_file_mtimes(target) == mtimes_before
    )


def test_job_runs_from_cli(spark, realistic, target):
    main(
        ["shard_documents", realistic, "--shards", "3", "--save", target],
        discover_jobs(jobs),
    )
    assert spark.read.parquet(target).select("shard").distinct().count() == 3
