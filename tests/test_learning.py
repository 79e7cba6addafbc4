"""Tests that models are accurate on held-out data, avoid data leakage and match reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit

from tallyhouse.learning.fitting import (
    fit_classifier,
    fit_regression,
    linear_predictor,
    predict_probability,
)
from tallyhouse.learning.goal_success import predict_goal_success
from tallyhouse.learning.patterns import cluster_goal_names
from tallyhouse.learning.pledge_effect import estimate_pledge_effect
from tallyhouse.learning.revenue_factors import fit_revenue_drivers, fit_ols
from tallyhouse.learning.segments import segment_users
from tallyhouse.learning.user_activity import forecast_user_entries, predict_user_churn
from tallyhouse.operators.linking import connected_components
from tallyhouse.plans.builds import build_users
from tallyhouse.plans.cleaning import clean_datapoints
from tallyhouse.plans.repairs import dedupe_goals
from tallyhouse.reports.engagement import user_engagement_summary
from tallyhouse.sources.tables import TableStore
from tests.exports import (
    DEFAULT_GOAL_KEY,
    epoch,
    generate_edge_case_rows,
    write_exports,
)
from tests.support import assert_same_rows, get_expected_rows, table


def _compute_roc_auc(labels_and_scores) -> float:
    labels, scores = map(np.array, zip(*labels_and_scores, strict=True))
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def _count_entries_by_user(source: str, start: datetime, end: datetime) -> Counter:
    entries = [
        row
        for row in get_expected_rows(clean_datapoints, source)
        if None not in (row.user_id, row.logged_at)
    ]
    return Counter(row.user_id for row in entries if start <= row.logged_at < end)


def test_predict_goal_success(spark, any_exports, realistic, target):
    predictions = predict_goal_success(spark, any_exports, target).collect()
    expected = []
    for goal in get_expected_rows(dedupe_goals, any_exports):
        won = [False, True, None][goal.completion_status]
        role = (
            "score"
            if won is None
            else "train" if goal.created_at < datetime(2019, 7, 1) else "test"
        )
        expected.append((goal.user_id, goal.goal_id, goal.created_at, role, won))
    assert_same_rows([row[:-1] for row in predictions], expected)
    assert all(0 <= row.p_won <= 1 for row in predictions)

    if any_exports == realistic:
        auc = _compute_roc_auc(
            (row.won, row.p_won) for row in predictions if row.role == "test"
        )
        metrics = TableStore(spark, target).read("models/goal_success/quality").first()
        assert auc >= 0.6 and metrics.area_under_roc == pytest.approx(auc, abs=0.001)
        assert (
            len(PipelineModel.load(f"{target}/models/goal_success/pipeline").stages)
            == 2
        )


@pytest.mark.parametrize(
    ("labels", "chance", "mean"),
    [([], 0.5, 0.0), ([True] * 3, 1.0, 1.0), ([False], 0.0, 0.0)],
)
def test_empty_or_single_class_training_data_yields_constant_model(
    spark, labels, chance, mean
):
    train_df = table(
        spark, "x double, y boolean", [(float(x), y) for x, y in enumerate(labels)]
    )
    prediction_cols = predict_probability(
        fit_classifier(train_df, "y", ["x"])
    ), linear_predictor(fit_regression(train_df, "y", ["x"]))
    assert table(spark, "x double", [(9.0,)]).select(*prediction_cols).first() == (
        chance,
        mean,
    )


def test_predict_user_churn(spark, any_exports, realistic):
    cutoff = datetime(2019, 11, 1)
    window = timedelta(days=60)
    active_users, retained_users = (
        _count_entries_by_user(any_exports, start, start + window)
        for start in (cutoff - window, cutoff)
    )
    predictions = predict_user_churn(spark, any_exports).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        [(user, user not in retained_users) for user in active_users],
    )
    assert all(0 <= row.p_churn <= 1 for row in predictions)
    if any_exports == realistic:
        assert _compute_roc_auc(row[1:] for row in predictions) >= 0.75


def test_forecast_user_entries(spark, any_exports, realistic):
    cutoff = datetime(2019, 12, 1)
    window = timedelta(days=28)
    previous_counts, actual_counts = (
        _count_entries_by_user(any_exports, start, start + window)
        for start in (cutoff - window, cutoff)
    )
    users = _count_entries_by_user(any_exports, datetime.min, cutoff)
    forecasts = forecast_user_entries(spark, any_exports).collect()
    assert_same_rows(
        [row[:3] for row in forecasts],
        [(user, previous_counts[user], actual_counts[user]) for user in users],
    )
    assert all(0 <= row.forecast_entries < float("inf") for row in forecasts)
    if any_exports == realistic:
        log_baseline, log_actual, log_forecast = np.log1p(
            [row[1:] for row in forecasts]
        ).T
        assert np.mean((log_forecast - log_actual) ** 2) <= 0.9 * np.mean(
            (log_baseline - log_actual) ** 2
        )


@pytest.mark.parametrize(
    ("job", "cutoff"),
    [(predict_user_churn, "2019-11-01"), (forecast_user_entries, "2019-12-01")],
)
def test_entries_at_or_after_cutoff_do_not_leak_into_predictions(
    spark, tmp_path, job, cutoff
):
    def get_predictions(subdir, tables):
        return [
            (row.user_id, row[-1])
            for row in job(spark, write_exports(tmp_path / subdir, **tables)).collect()
        ]

    tables = generate_edge_case_rows(seed=3)
    cutoff_entries = [
        {"user_id": row["user_id"], "logged_at": f"{cutoff}T00:00:00Z"}
        for row in tables["main_datapoints"]
    ]
    baseline = get_predictions("given", tables)
    assert baseline
    assert_same_rows(
        get_predictions(
            "more",
            tables | {"main_datapoints": tables["main_datapoints"] + cutoff_entries},
        ),
        baseline,
    )


def test_segment_users(spark, any_exports, realistic, target):
    segmented_df = segment_users(spark, any_exports, target)
    users = get_expected_rows(user_engagement_summary, any_exports)
    assignments = segmented_df.collect()
    assert_same_rows(
        [row[:5] for row in assignments],
        [[user[column] for column in segmented_df.columns[:5]] for user in users],
    )
    assert TableStore(spark, target).read(
        "models/user_segments/centers"
    ).count() == len({row.segment for row in assignments})
    if not assignments:
        return

    log_features = np.log1p([row[1:5] for row in assignments])
    segments = np.array([row.segment for row in assignments])
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in segments]
    )
    squared_distances = ((scaled_features - centroids) ** 2).sum(axis=1)
    assert [row.squared_distance for row in assignments] == pytest.approx(
        squared_distances, abs=1e-9
    )
    if any_exports == realistic:
        assert (
            set(segments) == {1, 2, 3, 4, 5}
            and squared_distances.sum() <= 0.35 * (scaled_features**2).sum()
        )


def test_users_with_identical_features_share_one_segment(spark, tmp_path):
    source = write_exports(
        tmp_path, main_goals=[{"user_id": user} for user in "abcdefg"]
    )
    assert {row[-2:] for row in segment_users(spark, source).collect()} == {(1, 0.0)}


def test_revenue_regression_matches_numpy(spark, realistic):
    has_card_by_user = {
        user.id: user.has_credit_card
        for user in get_expected_rows(build_users, realistic)
    }
    users = get_expected_rows(user_engagement_summary, realistic)
    design_matrix = np.array(
        [
            [
                1,
                *np.log1p([u.goals, u.active_days]),
                u.premium_plan_id is not None,
                has_card_by_user[u.user_id],
            ]
            for u in users
        ]
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(
        design_matrix, np.log1p([user.charged for user in users])
    )
    std_errors = np.sqrt(
        rss / (len(users) - 5) * np.diag(np.linalg.inv(design_matrix.T @ design_matrix))
    )
    term_names = ["intercept", "log_goals", "log_active_days", "has_plan", "has_card"]
    expected = [
        (*row, len(users))
        for row in zip(
            term_names, coefficients.tolist(), std_errors.tolist(), strict=True
        )
    ]
    assert_same_rows(fit_revenue_drivers(spark, realistic), expected)


@pytest.mark.parametrize("users", [0, 5, 12])
def test_regression_returns_null_estimates_for_too_few_users_or_collinear_terms(
    spark, tmp_path, users
):
    # Users have a plan if and only if they have a card, so the two terms are perfectly collinear.
    subscriber_fields = {"has_credit_card": "TRUE", "premium_plan": "beelite"}
    owners = [
        {"user_id": str(n)} | (subscriber_fields if n < 3 else {}) for n in range(users)
    ]
    goals = [
        owner | {"goal_id": str(goal_id)}
        for n, owner in enumerate(owners)
        for goal_id in range(n % 4 + 1)
    ]
    entries = [owner | {"logged_at": "2019-01-01T00:00:00Z"} for owner in owners[::2]]
    coefficients_df = fit_revenue_drivers(
        spark, write_exports(tmp_path, main_goals=goals, main_datapoints=entries)
    )
    assert [row[1:] for row in coefficients_df.collect()] == [(None, None, users)] * 5


@pytest.mark.parametrize("rows", [98, 147, 1000])
def test_constant_term_is_detected_as_collinear_despite_floating_point_error(
    spark, rows
):
    terms = {"varying": col("id") % 5, "constant": lit(1)}
    coefficients_df = fit_ols(
        spark.range(rows, numPartitions=rows // 49), col("id") % 7, terms
    )
    assert [row.coefficient for row in coefficients_df.collect()] == [None] * 3


def test_matching_recovers_treatment_effect_despite_confounding(spark, tmp_path):
    # Synthetic goals: engaged users log more and raise their pledge more often, which inflates the
    # unadjusted difference. The true effect of a pledge increase is three more active days.
    rng = random.Random(0)
    goals = []
    entries = []
    pledges = []
    for user_index in range(300):
        goal, is_engaged = {"user_id": str(user_index)}, user_index % 2
        is_treated = rng.random() < (0.7 if is_engaged else 0.2)
        active_days = [
            *range(1 + 10 * is_engaged),
            *range(42, 42 + 12 * is_engaged + 3 * is_treated + rng.randrange(4)),
        ]
        goals.append(goal)
        entries += [
            goal
            | {"logged_at": f"{(DEFAULT_GOAL_KEY[2] + timedelta(day)).isoformat()}Z"}
            for day in active_days
        ]
        pledges += [
            goal
            | {"logged_at": epoch("2019-01-20"), "event": "P++", "new_amount": "10"}
        ] * is_treated

    source = write_exports(
        tmp_path, main_goals=goals, main_datapoints=entries, raw_pledges=pledges
    )
    effects = {
        row.outcome: row for row in estimate_pledge_effect(spark, source).collect()
    }
    estimate = effects["active_days"]
    assert (
        2.5 < estimate.effect_low < 3 < estimate.effect_high < 3.5
        and estimate.unadjusted_difference > 7
    )
    assert (
        estimate.matched_goals == len(pledges)
        and effects["baseline_active_days"].effect == 0
    )
    assert (effects["won"].matched_goals, effects["won"].effect) == (0, None)


def _is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    prefix_len = next(
        (i for i, char in enumerate(shorter) if char != longer[i]), len(shorter)
    )
    return longer[prefix_len + 1 :] in (shorter[prefix_len:], shorter[prefix_len + 1 :])


def test_goal_name_clusters_match_brute_force_pairwise_comparison(spark, any_exports):
    name_counts = Counter(
        goal.goal_id.lower() for goal in get_expected_rows(dedupe_goals, any_exports)
    )
    singletons = [{name} for name in name_counts if len(name) < 5]
    clusters = []
    for name in (name for name in name_counts if len(name) >= 5):
        matches = [
            cluster
            for cluster in clusters
            if any(_is_one_edit_apart(name, member) for member in cluster)
        ]
        clusters = [cluster for cluster in clusters if cluster not in matches] + [
            {name}.union(*matches)
        ]

    expected = []
    for cluster in singletons + clusters:
        canonical_name, total_goals = min(
            cluster, key=lambda name: (-name_counts[name], name)
        ), sum(name_counts[name] for name in cluster)
        expected += [
            (name, name_counts[name], canonical_name, len(cluster), total_goals)
            for name in cluster
        ]
    assert_same_rows(cluster_goal_names(spark, any_exports), expected)


def test_connected_components_handles_long_chain_and_large_star_graphs(spark, at_scale):
    edges = [(node, node + 1) for node in range(200)] + [
        (1000, leaf) for leaf in range(1001, 1200)
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        table(spark, "node bigint, neighbor bigint", edges)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(201)),
        list(range(1000, 1200)),
    ]
