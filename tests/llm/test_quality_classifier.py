"""Tests for the rule ensemble's held-out accuracy, sparsity and edge case handling."""

import math
import random

from pyspark.sql.functions import lit

from tallyhouse.llm import quality_classifier
from tallyhouse.llm import jobs
from tallyhouse.llm.quality_classifier import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    score_documents,
    extract_tree_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    read_corpus_table,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_physical_plan, table

TREE_DEBUG_STRING = """DecisionTreeClassificationModel: uid=dtc_0, depth=2, numNodes=5, numClasses=2, numFeatures=9
  If (feature 0 <= 40.5)
   If (feature 0 <= 1.0E-4)
    Predict: 0.0
   Else (feature 0 > 1.0E-4)
    Predict: 1.0
  Else (feature 0 > 40.5)
   Predict: 0.0
"""


def _create_labels_df(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


def test_extracts_one_rule_per_tree_path():
    is_short = Condition("n_words", "<=", 40.5)
    is_empty = Condition("n_words", "<=", 1e-4)
    expected = [
        (is_short,),
        (is_empty,),
        (is_short, is_empty._replace(operator=">")),
        (is_short._replace(operator=">"),),
    ]
    assert list(extract_tree_rules(TREE_DEBUG_STRING)) == expected


def test_held_out_documents_are_classified_correctly(spark, realistic):
    predictions = {
        row.doc_id: row for row in jobs.classify_quality(spark, realistic).collect()
    }
    held_out_labels = [
        row
        for row in read_corpus_table(realistic, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        is_correct = [
            predictions[row["doc_id"]].predicted == label
            for row in held_out_labels
            if row["quality"] == label
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_held_out_labels_do_not_leak_into_training(spark):
    documents_df = create_documents_df(spark, map(str, range(60)))
    labels_df = documents_df.select(
        "doc_id", (~jobs.is_held_out()).cast("int").alias("quality")
    )
    assert jobs.fit_quality_model(documents_df, labels_df) == (
        math.log(labels_df.filter("quality = 1").count() + 1),
        {},
    )


def test_learns_feature_interaction_from_noisy_labels_with_few_rules(spark):
    # Synthetic documents are low quality only when both uppercase and symbol-heavy; either feature alone is fine.
    def generate_text(doc_id):
        text = (" ## " if doc_id % 2 else " ").join(
            generate_words(doc_id, 20 + doc_id % 50)
        )
        return text.upper() if doc_id % 4 > 1 else text

    rng = random.Random(0)
    documents_df = create_documents_df(spark, map(generate_text, range(1_200)))
    labels_df = _create_labels_df(
        spark,
        [
            (doc_id, int((doc_id % 4 != 3) != (rng.random() < 0.05)))
            for doc_id in range(800)
        ],
    )
    model = fit_rule_ensemble(documents_df, labels_df, max_rows=500, penalty=0.01)
    held_out_df = score_documents(documents_df.filter("doc_id >= 800"), model)
    assert held_out_df.filter("predicted != int(doc_id % 4 != 3)").count() <= 4
    assert 0 < len(model.weights) <= 25 and "capital_share" in str(model)


def test_scores_match_rule_weights_on_edge_cases(spark):
    short_rule = (Condition("n_words", ">", 0.0), Condition("n_words", "<=", 3.0))
    diversity_rule = (
        Condition("n_words", ">", 1.0),
        Condition("distinct_triple_share", ">", 0.9),
    )
    model = RuleEnsemble(-1.0, {short_rule: 1.0, diversity_rule: 3.0})
    texts = [
        None,
        "",
        "one",
        "one",
        "a b c",
        "la " * 700_000,
        " ".join(generate_words("long", 50_000)),
    ]
    documents_df = with_extra_columns(
        create_documents_df(spark, texts), "score", "statistics"
    )
    scored_df = score_documents(documents_df, model)
    expected = [
        (1 / (1 + math.exp(-logit)), int(logit >= 0), "extra")
        for logit in (-1, -1, 0, 0, 3, -1, 2)
    ]
    assert_same_rows(scored_df.select("score", "predicted", "statistics"), expected)
    assert (
        get_physical_plan(scored_df.filter("predicted = 1")).count("ArrowEvalPython")
        == 1
    )


def test_intercept_only_model_ignores_invalid_labels_and_respects_max_rows(spark):
    documents_df = create_documents_df(spark, EDGE_CASE_TEXTS * 10)
    duplicated_df = documents_df.union(documents_df).union(
        documents_df.withColumn("doc_id", lit(None))
    )
    labels_df = _create_labels_df(
        spark,
        [
            (0, 1),
            (0, 1),
            (1, 1),
            (2, None),
            (3, 0),
            (3, 1),
            (4, 7),
            (None, 0),
            (999, 0),
        ],
    )
    assert fit_rule_ensemble(duplicated_df, labels_df) == (math.log(3), {})
    assert fit_rule_ensemble(
        duplicated_df, documents_df.selectExpr("doc_id", "1 AS quality"), max_rows=9
    ) == (math.log(10), {})


def test_empty_training_data_yields_neutral_scores(spark):
    model = fit_rule_ensemble(
        create_documents_df(spark, []), _create_labels_df(spark, [])
    )
    assert_same_rows(
        score_documents(create_documents_df(spark, ["text"]), model).select(
            "score", "predicted"
        ),
        [(0.5, 1)],
    )
    assert score_documents(create_documents_df(spark, []), model).isEmpty()


def test_plan_size_does_not_grow_with_candidate_rule_count(spark):
    fields = ", ".join(
        f"double(id) AS {name}" for name in quality_classifier.FEATURE_NAMES
    )
    features_df = spark.range(5).selectExpr("id", f"struct({fields}) AS statistics")
    rules = [
        (("n_words", ">", float(threshold)), ("word_bytes", "<=", 3.0))
        for threshold in range(300)
    ]
    one_rule_df, all_rules_df = (
        quality_classifier._with_rule_matches(features_df, subset)
        for subset in (rules[:1], rules)
    )
    assert len(get_physical_plan(all_rules_df)) < 1.5 * len(
        get_physical_plan(one_rule_df)
    )
    assert all(
        row.matches == [threshold < row.id <= 3 for threshold in range(300)]
        for row in all_rules_df.collect()
    )
