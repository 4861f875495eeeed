"""Tests for the loan default model: test set metrics, persistence, scoring and explanations."""

import math
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.ml import features, profiles
from loanrisk.ml.forest import (
    DefaultModel,
    ForestSettings,
    ModelNotFound,
    NoTrainingData,
)
from loanrisk.ml.splits import with_split
from loanrisk.operators.scaling import BROADCAST_LIMIT_SETTING, fits_broadcast
from loanrisk.plans import modelling
from loanrisk.queries import applications, model, streams
from loanrisk.queries.definitions import load_sql_definitions
from loanrisk.queries.folder import load, get_table_path
from loanrisk.schema import CATEGORIES, FEATURES, LABEL, PROBABILITY
from tests.support import (
    assert_same_rows,
    frame,
    loan,
    compute_pairwise_auc,
    collect_rows,
    run_sql,
    setting,
)

SMALL_FOREST = ForestSettings(trees=10, max_depth=3)


@pytest.fixture(scope="module")
def labels(spark, medium_dir):
    return dict(collect_rows(model.training_set(spark, medium_dir), "id", LABEL))


@pytest.fixture(scope="module")
def predictions(spark, medium_dir):
    return {row.id: row for row in model.predict_default(spark, medium_dir).collect()}


@pytest.fixture(scope="module")
def small_model(spark, small_dir):
    return DefaultModel.fit(model.training_set(spark, small_dir), SMALL_FOREST)


def test_predictions_meet_min_auc_on_test_split(predictions, labels):
    assert {id: row[LABEL] for id, row in predictions.items()} == labels
    assert all(
        row.prediction == (row[PROBABILITY] > 0.5) for row in predictions.values()
    )
    test_rows = [row for row in predictions.values() if row.split == "test"]
    assert {row.prediction for row in test_rows} == {0, 1}
    assert (
        compute_pairwise_auc((row[LABEL], row[PROBABILITY]) for row in test_rows)
        >= 0.65
    )


def test_classification_report_matches_test_predictions(spark, medium_dir, predictions):
    report = {
        row.report_row: row
        for row in model.train_and_evaluate(spark, medium_dir).collect()
    }
    test_rows = [row for row in predictions.values() if row.split == "test"]
    risky_metrics = report["1"]
    assert (
        report["macro avg"].support == len(test_rows) == math.ceil(len(predictions) / 5)
    )
    assert risky_metrics.recall == pytest.approx(
        mean(row.prediction for row in test_rows if row[LABEL])
    )
    assert risky_metrics.precision == pytest.approx(
        mean(row[LABEL] for row in test_rows if row.prediction)
    )
    assert risky_metrics.accuracy == pytest.approx(report["weighted avg"].recall)
    expected_auc = compute_pairwise_auc(
        (row[LABEL], row[PROBABILITY]) for row in test_rows
    )
    assert risky_metrics.roc_auc == pytest.approx(expected_auc)


def test_save_load_roundtrip_preserves_predictions(spark, medium_dir, predictions):
    rows = model.model_roundtrip(spark, medium_dir).collect()
    assert len(rows) == len(predictions)
    for id, before, after, num_trees in rows:
        assert (after, num_trees) == (before, 100)
        assert before == pytest.approx(predictions[id][PROBABILITY])


def test_portfolio_scores(spark, medium_dir, predictions):
    scores = model.score_portfolio(spark, medium_dir)
    complete_loans = model.training_set(spark, medium_dir).drop(LABEL)
    assert_same_rows(scores.select("id", *FEATURES), complete_loans)
    for id, probability, score, segment in collect_rows(scores.drop(*FEATURES)):
        assert probability == pytest.approx(predictions[id][PROBABILITY])
        assert score == np.round(probability * 100, 2)
        assert (
            segment
            == ["Low Risk", "Medium Risk", "High Risk"][(score > 20) + (score > 50)]
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_batch_and_streaming_application_scores_match(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = applications.score_applications(spark, data_dir)
    assert_same_rows(streams.score_applications_stream(spark, data_dir), scores)
    valid = run_sql(data_dir, load_sql_definitions()["validate_applications"]).filter(
        "accepted"
    )
    expected = valid.select("request_id", *FEATURES).fetchall()
    assert_same_rows(scores.select("request_id", *FEATURES), expected)
    for probability, score, segment in collect_rows(
        scores, PROBABILITY, "risk_score", "risk_segment"
    ):
        assert (
            probability == round(probability, 4)
            and abs(score - 100 * probability) < 0.011
        )
        assert (
            segment
            == ["Low Risk", "Medium Risk", "High Risk"][(score >= 20) + (score >= 50)]
        )


def test_invalid_requests_are_rejected_with_errors(
    spark, odd_dir, small_model, tmp_path
):
    small_model.save(spark, f"{tmp_path}/model")
    requests_path = get_table_path(odd_dir, "applications")
    result = modelling.score_requests(
        spark, f"{tmp_path}/model", requests_path, str(tmp_path)
    )
    invalid = run_sql(odd_dir, load_sql_definitions()["validate_applications"]).filter(
        "NOT accepted"
    )
    expected = invalid.select("request_id", "errors").fetchall()
    assert_same_rows(result.rejected.select("request_id", "errors"), expected)


def test_rate_and_grade_have_high_feature_importance(spark, medium_dir):
    rows = model.feature_importance(spark, medium_dir).orderBy("position").collect()
    importance = {row.feature: row.importance for row in rows}
    assert sorted(importance) == sorted(FEATURES) and sum(
        importance.values()
    ) == pytest.approx(1)
    assert list(importance.values()) == sorted(importance.values(), reverse=True)
    assert importance["int_rate"] + importance["grade"] >= 0.25
    assert importance["int_rate"] > max(
        importance["home_ownership"], importance["term"]
    )


def test_cross_validation_tests_every_loan_once_per_depth(spark, medium_dir, labels):
    folds_by_depth = defaultdict(list)
    for row in model.cross_validate_forest(spark, medium_dir).collect():
        folds_by_depth[row.max_depth].append(row)
    best_depth = max(
        sorted(folds_by_depth),
        key=lambda depth: mean(row.roc_auc for row in folds_by_depth[depth]),
    )
    assert sorted(folds_by_depth) == [4, 8]
    for depth, folds in folds_by_depth.items():
        assert sorted(row.fold for row in folds) == [1, 2, 3]
        assert sum(row.test_loans for row in folds) == len(labels)
        assert sum(row.test_risky for row in folds) == sum(labels.values())
        assert all(
            row.roc_auc >= 0.65 and row.is_best == (depth == best_depth)
            for row in folds
        )


@pytest.mark.parametrize("tables, least_area", [("medium_dir", 0.65), ("odd_dir", 0)])
def test_out_of_time_validation_covers_latest_year(spark, request, tables, least_area):
    data_dir = request.getfixturevalue(tables)
    examples = features.build_training_examples(
        load(spark, data_dir, "loans"), "issue_d"
    ).dropna()
    issue_dates = [row.issue_d for row in examples.collect()]
    latest_year = max(issue_dates).year
    monthly_metrics = model.out_of_time_validation(spark, data_dir).collect()
    expected = Counter(
        day.replace(day=1) for day in issue_dates if day.year == latest_year
    )
    assert {row.issue_month: row.loan_count for row in monthly_metrics} == expected
    assert all(0 <= row.avg_probability <= 1 for row in monthly_metrics)
    assert mean(row.roc_auc for row in monthly_metrics) >= least_area


def test_explanations_are_sorted_by_descending_contribution(spark, odd_dir):
    deltas_by_loan = defaultdict(list)
    for row in model.explain_scores(spark, odd_dir).orderBy("position").collect():
        deltas_by_loan[row.id].append(row.score_increase)
    assert deltas_by_loan and min(map(min, deltas_by_loan.values())) > 0
    assert all(
        len(deltas) <= 3 and deltas == sorted(deltas)[::-1]
        for deltas in deltas_by_loan.values()
    )


def test_training_is_independent_of_partitioning(spark, small_dir, small_model):
    examples = model.training_set(spark, small_dir)
    retrained_model = DefaultModel.fit(examples.repartition(3, "grade"), SMALL_FOREST)
    assert_same_rows(retrained_model.predict(examples), small_model.predict(examples))


def test_per_profile_scoring_matches_per_loan_scoring(spark, odd_dir, small_model):
    examples = model.training_set(spark, odd_dir)
    with setting(spark, BROADCAST_LIMIT_SETTING, -1):
        no_broadcast_scores = small_model.predict(examples)
    assert_same_rows(small_model.predict(examples), no_broadcast_scores)
    per_loan_scores = small_model.predict_binned(
        small_model.binning.transform(examples)
    )
    assert_same_rows(no_broadcast_scores, per_loan_scores.drop(*profiles.BIN_COLS))


def test_profiles_sharing_join_key_use_broadcast_join(spark, small_model, capsys):
    loans = [loan(id, annual_inc=2000.0 * id) for id in range(100)]
    binned = small_model.binning.transform(frame(spark, loans, schema.LOANS))
    with setting(spark, BROADCAST_LIMIT_SETTING, 1500):
        assert not fits_broadcast(binned.select(*profiles.PROFILE_COLS).distinct())
        scored = small_model.predict_profiles(binned)
    scored.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert_same_rows(scored, small_model.predict_binned(binned))


def test_training_encodes_each_profile_once(spark, monkeypatch):
    encoded_counts = []
    original_transform = features.FeatureEncoder.transform

    def spy_transform(self, df):
        encoded_counts.append(df.count())
        return original_transform(self, df)

    monkeypatch.setattr(features.FeatureEncoder, "transform", spy_transform)
    loans = frame(
        spark, [loan(id, grade="AB"[id % 2]) for id in range(50)], schema.LOANS
    )
    DefaultModel.fit(features.build_training_examples(loans), SMALL_FOREST)
    assert encoded_counts == [2]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_profiles_preserve_loan_counts(spark, request, tables):
    examples = model.training_set(spark, request.getfixturevalue(tables))
    binning = profiles.fit_bins(examples, 16)
    assert all(3 <= len(splits) <= 17 for splits in binning.getSplitsArray())
    train_df = profiles.build_training_rows(examples, binning, rows_per_profile=3)
    profile_sizes = train_df.groupBy(LABEL, *profiles.PROFILE_COLS).agg(
        F.count("*"), F.sum(profiles.LOAN_COUNT_COL)
    )
    assert all(
        row_count == min(round(loan_count), 3)
        for *_, row_count, loan_count in profile_sizes.collect()
    )
    grouped = train_df.groupBy(LABEL, *CATEGORIES)
    assert_same_rows(
        grouped.sum(profiles.LOAN_COUNT_COL),
        examples.groupBy(LABEL, *CATEGORIES).count(),
    )


def test_save_overwrites_existing_model_with_single_class_model(
    spark, small_model, tmp_path
):
    with pytest.raises(ModelNotFound):
        DefaultModel.load(spark, str(tmp_path))
    small_model.save(spark, str(tmp_path))
    negative_examples = features.build_training_examples(
        frame(spark, [loan(1), loan(2)], schema.LOANS)
    )
    DefaultModel.fit(negative_examples, SMALL_FOREST).save(spark, str(tmp_path))
    unseen = frame(spark, [loan(3, grade="Z", term="", loan_amnt=-1.0)], schema.LOANS)
    assert (
        DefaultModel.load(spark, str(tmp_path)).predict(unseen).first()[PROBABILITY]
        == 0
    )


def test_fit_rejects_empty_or_high_cardinality_data(spark, small_dir):
    examples = model.training_set(spark, small_dir)
    with pytest.raises(NoTrainingData):
        DefaultModel.fit(examples.limit(0))
    high_cardinality_df = examples.withColumn("grade", F.col("id").cast("string"))
    with pytest.raises(ValueError, match="distinct values"):
        DefaultModel.fit(high_cardinality_df, ForestSettings(max_vocabulary=100))


def test_auc_is_comparable_to_unbinned_random_forest(spark, medium_dir, predictions):
    examples = with_split(model.training_set(spark, medium_dir))
    train_df = examples.where("split = 'train'")
    weight = features.balanced_weight(features.class_sizes(train_df))
    encoded = features.FeatureEncoder.fit(train_df).transform(
        examples.withColumn("weight", weight)
    )
    baseline = RandomForestClassifier(
        labelCol=LABEL, weightCol="weight", numTrees=100, maxDepth=6
    )
    scored = (
        baseline.setSeed(1).fit(encoded.where("split = 'train'")).transform(encoded)
    )
    test_rows = collect_rows(scored.where("split = 'test'"), "id", LABEL, "probability")
    model_auc = compute_pairwise_auc(
        (label, predictions[id][PROBABILITY]) for id, label, _ in test_rows
    )
    assert (
        model_auc
        >= compute_pairwise_auc((label, vector[1]) for _, label, vector in test_rows)
        - 0.01
    )
