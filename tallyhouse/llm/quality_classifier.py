"""An interpretable quality classifier: a short list of weighted rules over text features.

Implements the rule ensemble (RuleFit) of Friedman and Popescu (2008). Every path from the root of a shallow tree is a
candidate rule. A lasso logistic regression selects a sparse subset, which is compiled into a single Spark expression.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    exp,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tallyhouse.llm.columns import column, unique_column_name, with_arrow_columns
from tallyhouse.llm.labels import get_consistent_labels
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.words import TokenizedTexts
from tallyhouse.sources.scratch import materialize

MAX_TRAINING_ROWS = 20_000

_PROSE_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = {
    "capital_share": ascii_uppercase,
    "digit_share": digits,
    "prose_mark_share": _PROSE_PUNCTUATION,
    "symbol_share": "".join(
        char for char in punctuation if char not in _PROSE_PUNCTUATION
    ),
    "line_break_share": "\n",
}
FEATURE_NAMES = (
    "n_words",
    "word_bytes",
    "doubled_word_share",
    "distinct_triple_share",
    *_CHARACTER_CLASSES,
)

_TREE_BRANCH_PATTERN = re.compile(
    r"^  ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A `<=` or `>` comparison of one feature against a threshold."""

    statistic: str
    operator: str
    bound: float


Rule = tuple[Condition, ...]


def _rule_to_sql(rule: Rule, features_col: str) -> str:
    return " AND ".join(
        f"{features_col}.{name} {operator} {bound!r}D" for name, operator, bound in rule
    )


class RuleEnsemble(NamedTuple):
    """A logistic model whose log-odds for label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, features_col: str) -> Column:
        """Return the probability of label 1, given the name of a struct column with the `FEATURE_NAMES` fields."""
        terms = [
            f"if({_rule_to_sql(rule, features_col)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-expr(" + ".join([f"{self.intercept!r}D", *terms]))))

    def __str__(self) -> str:
        lines = [f"{self.intercept:+.2f} always"]
        for rule, weight in sorted(
            self.weights.items(), key=lambda item: -abs(item[1])
        ):
            conditions = " and ".join(
                f"{name} {operator} {bound:.4g}" for name, operator, bound in rule
            )
            lines.append(f"{weight:+.2f} if {conditions}")
        return "\n".join(lines)


def _compute_features(texts: pa.Array) -> list[pa.Array]:
    text_bytes = RaggedArray.of_bytes(texts)
    words = TokenizedTexts.of(texts)
    histograms = np.array(
        [np.bincount(text_bytes.row(i), minlength=256) for i in range(len(texts))]
    ).reshape(-1, 256)
    n_words, hashes = words.counts(), words.hashes()
    row_ids = RaggedArray(hashes, words.offsets).owners()
    repeat_row_ids = row_ids[1:][
        (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    ]
    fractions = [
        (text_bytes.lengths(), n_words),
        (np.bincount(repeat_row_ids, minlength=len(texts)), n_words),
        (words.shingle_sets(3).lengths(), n_words - 2),
        *(
            (histograms[:, list(chars.encode())].sum(axis=1), text_bytes.lengths())
            for chars in _CHARACTER_CLASSES.values()
        ),
    ]
    values = [
        n_words.astype(float),
        *(
            numerator / np.maximum(denominator, 1)
            for numerator, denominator in fractions
        ),
    ]
    return [pa.StructArray.from_arrays(values, FEATURE_NAMES)]


def _with_features(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    fields = ", ".join(f"{feature}: double" for feature in FEATURE_NAMES)
    return with_arrow_columns(
        df, [column(text_col)], _compute_features, f"{output_col} struct<{fields}>"
    )


def extract_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Parse an MLlib tree's debug string and yield the path to each node as a rule.

    Only the last, tightest bound on a path is kept for each feature and operator.
    """
    path: list[Condition] = []
    for indent, feature, operator, bound in _TREE_BRANCH_PATTERN.findall(debug_string):
        path[len(indent) :] = [
            Condition(FEATURE_NAMES[int(feature)], operator, float(bound))
        ]
        yield tuple(
            sorted(
                {
                    (condition.statistic, condition.operator): condition
                    for condition in path
                }.values()
            )
        )


def _sample_training_rows(
    documents: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Materialize `statistics` and `label` for the labelled documents with the lowest id hashes, ordered by id."""
    id_hash = pmod(xxhash64(lit(seed), "id"), lit(1 << 53))
    # Pre-filter the labels so that each task doesn't send its own `max_rows` rows to the global limit.
    prefiltered = labels.filter(
        id_hash < (1 << 53) * (2 * max_rows + 100) / max(labels.count(), 1)
    )
    sample = broadcast(prefiltered.orderBy(id_hash, "id").limit(max_rows))
    features_df = _with_features(documents.join(sample, "id"), "text", "statistics")
    train_df = features_df.groupBy("id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    return materialize(train_df.orderBy("id").limit(max_rows))


def _to_labeled_vectors(df: DataFrame, features: Column) -> DataFrame:
    return df.select("label", array_to_vector(features).alias("features"))


def _with_rule_matches(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `matches`, an array with one boolean per rule.

    Rules are evaluated on Arrow batches, because planning hundreds of them as an expression would use a lot of memory.
    """

    def evaluate_rules(*features: pa.Array) -> list[pa.Array]:
        values = {
            name: array.to_numpy()
            for name, array in zip(FEATURE_NAMES, features, strict=True)
        }
        matches = np.ones((len(features[0]), len(rules)), bool)
        for rule_index, rule in enumerate(rules):
            for name, operator, bound in rule:
                matches[:, rule_index] &= (
                    values[name] <= bound if operator == "<=" else values[name] > bound
                )
        return [
            RaggedArray(
                matches.ravel(), np.arange(len(matches) + 1) * len(rules)
            ).to_lists()
        ]

    return with_arrow_columns(
        df,
        [col("statistics")[name] for name in FEATURE_NAMES],
        evaluate_rules,
        "matches array<boolean>",
    )


def _deduplicate_rules(rules: Sequence[Rule], df: DataFrame) -> list[Rule]:
    """Deduplicate sorted rules that match exactly the same rows, keeping the median of each group's shortest rules."""
    matches = (
        _with_rule_matches(df, rules)
        .selectExpr("id", "posexplode(matches) AS (rule, holds)")
        .filter("holds")
    )
    rules_by_fingerprint = defaultdict(list)
    for rule_index, fingerprint in sorted(
        matches.groupBy("rule").agg(bit_xor(xxhash64("id"))).collect()
    ):
        rules_by_fingerprint[fingerprint].append(rules[rule_index])
    shortest = (
        [rule for rule in group if len(rule) == min(map(len, group))]
        for group in rules_by_fingerprint.values()
    )
    return [group[len(group) // 2] for group in shortest]


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    num_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a 0/1 classifier on text features only, using a uniform sample of at most `max_rows` labelled documents.

    A higher `penalty` selects fewer rules. Duplicate keys count once, and null or conflicting labels are ignored.
    If either class is missing, the model has no rules. With no training examples at all, it scores every text 0.5.
    """
    texts = documents.select(
        column(key_col).alias("id"), column(text_col).alias("text")
    )
    train_df = _sample_training_rows(
        texts, get_consistent_labels(labels, key_col, label_col), max_rows, seed
    )
    num_positive, num_negative = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    rules: list[Rule] = []
    if num_positive and num_negative:
        forest = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            maxBins=256,
            minInstancesPerNode=2,
            seed=seed,
        )
        forest_model = forest.fit(
            _to_labeled_vectors(
                train_df, F.array(*(f"statistics.{name}" for name in FEATURE_NAMES))
            )
        )
        rules = _deduplicate_rules(
            sorted(
                {
                    rule
                    for tree in forest_model.trees
                    for rule in extract_tree_rules(tree.toDebugString)
                }
            ),
            train_df,
        )
    if not rules:
        return RuleEnsemble(math.log((num_positive + 1) / (num_negative + 1)), {})

    # Aggregate documents with the same label and rule matches into one weighted example to keep lasso iterations cheap.
    indicators = _to_labeled_vectors(
        _with_rule_matches(train_df, rules), col("matches").cast("array<double>")
    )
    weighted_examples = materialize(
        indicators.coalesce(1).groupBy("label", "features").count()
    )
    # Disable standardization so that low-support rules are penalized as much as any other.
    lasso = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1,
        standardization=False,
        weightCol="count",
        tol=1e-4,
    )
    lasso_model = lasso.fit(weighted_examples)
    weights = zip(rules, lasso_model.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        lasso_model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_documents(
    documents: DataFrame, model: RuleEnsemble, text_col: str = "text"
) -> DataFrame:
    """Add a `score` from 0 to 1 computed over each full text, and `predicted`, which is 1 if the score is at least 0.5.

    Null text is scored as empty text, whose features are all 0. Identical texts get identical scores, and no shuffle is
    needed. Existing `score` and `predicted` columns are overwritten. Empty input produces empty output.
    """
    features_col = unique_column_name(documents, "statistics")
    scored = (
        _with_features(documents, text_col, features_col)
        .withColumn("score", model.score(features_col))
        .drop(features_col)
    )
    return scored.withColumn("predicted", expr("int(score >= 0.5)"))
