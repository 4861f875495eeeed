"""Tests for incremental rescoring, model promotion and portfolio stress testing."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk import schema
from loanrisk.ml.features import filter_complete_loans, build_training_examples
from loanrisk.ml.forest import DefaultModel, ForestSettings
from loanrisk.ml.stress import STANDARD_SCENARIOS
from loanrisk.operators.scaling import BROADCAST_LIMIT_SETTING
from loanrisk.plans import promotion, rescoring
from loanrisk.plans.modelling import run_stress_test, train_model
from loanrisk.queries import model as queries
from loanrisk.queries.folder import load, get_table_path
from loanrisk.schema import FEATURES, LABEL, PROBABILITY
from loanrisk.sources.run_log import RunLog
from loanrisk.sources.versions import list_superseded_folders
from tests.support import (
    make_change_record,
    frame,
    loan,
    compute_pairwise_auc,
    collect_rows,
    setting,
    stop,
    collect_column_values,
    write_parquet,
)

SMALL_FOREST = ForestSettings(trees=5, max_depth=3)


@pytest.fixture(scope="module")
def location(spark, small_dir, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("model"))
    train_model(spark, get_table_path(small_dir, "loans"), location, SMALL_FOREST)
    return location


@pytest.fixture(scope="module")
def model(spark, location):
    return DefaultModel.load(spark, location)


def collect_scores_by_id(model, loans) -> dict:
    rows = collect_rows(
        model.predict(filter_complete_loans(loans)), "id", *FEATURES, PROBABILITY
    )
    return {id: (tuple(features), probability) for id, *features, probability in rows}


def test_scores_only_new_loans_and_loans_with_changed_features(
    spark, model, tmp_path, monkeypatch
):
    live_scores = rescoring.LiveScores(spark, str(tmp_path), model)
    live_scores.start_from(frame(spark, map(loan, range(1, 5)), schema.LOANS))
    changes = [
        make_change_record(1, 1, day=1, loan_status="Default"),
        make_change_record(2, 2, day=1, int_rate=25.0),
        make_change_record(3, 3, day=1, is_deleted=True, int_rate=25.0),
        make_change_record(4, 4, day=1, grade=None),
        make_change_record(5, 5, day=1),
    ]
    scored_ids = []
    original_predict = DefaultModel.predict

    def spy_predict(self, df):
        scored_ids.extend(collect_column_values(df, "id"))
        return original_predict(self, df)

    monkeypatch.setattr(DefaultModel, "predict", spy_predict)
    live_scores.apply(frame(spark, changes, schema.LOAN_CHANGES))
    assert scored_ids == [2, 5]
    assert collect_column_values(live_scores.read(), "score_state", "id") == [
        "kept",
        "rescored",
        "added",
    ]


def test_initial_loans_are_scored_per_profile_above_broadcast_limit(
    spark, model, tmp_path, forest_inputs
):
    live_scores = rescoring.LiveScores(spark, str(tmp_path), model)
    with setting(spark, BROADCAST_LIMIT_SETTING, -1):
        live_scores.start_from(frame(spark, map(loan, range(50)), schema.LOANS))
    assert [df.count() for df in forest_inputs] == [1]
    scores = collect_rows(
        live_scores.read(), "score_state", "first_probability", PROBABILITY
    )
    assert [(state, initial == current) for state, initial, current in scores] == [
        ("kept", True)
    ] * 50


def test_snapshot_rewrite_is_deferred_until_next_run(spark, location, model, tmp_path):
    loans_path = write_parquet(
        tmp_path / "loans.parquet", map(loan, range(1, 6)), schema.LOANS
    )
    changes = [
        make_change_record(1, 1, day=9, int_rate=25.0),
        make_change_record(2, 2, day=1, int_rate=25.0),
        make_change_record(3, 1, day=2, int_rate=5.0),
        make_change_record(4, 3, day=2, is_deleted=True),
        make_change_record(5, 2, day=3),
        make_change_record(6, 6, day=3),
    ]

    def rescore(changes) -> tuple[list[tuple], int]:
        args = (
            location,
            loans_path,
            frame(spark, changes, schema.LOAN_CHANGES),
            f"{tmp_path}/out",
        )
        scores = rescoring.rescore_changed_loans(spark, *args)
        (snapshot_dir,) = tmp_path.glob("out/_live/*/snapshot")
        rows = collect_rows(
            scores, "id", "score_state", "first_probability", PROBABILITY
        )
        return sorted(rows), len(list_superseded_folders(spark, str(snapshot_dir)))

    reference_scores = collect_scores_by_id(
        model, frame(spark, [loan(1), loan(2, int_rate=25.0)], schema.LOANS)
    )
    base_prob = reference_scores[1][1]
    high_rate_prob = reference_scores[2][1]
    unchanged = ("kept", base_prob, base_prob)
    rescored = ("rescored", base_prob, high_rate_prob)
    expected = [
        (1, *rescored),
        (2, *unchanged),
        (4, *unchanged),
        (5, *unchanged),
        (6, "added", None, base_prob),
    ]
    assert rescore(changes) == (expected, 0)
    expected[2] = (4, *rescored)
    assert rescore([make_change_record(7, 4, day=4, int_rate=25.0)]) == (expected, 1)


def test_candidate_is_promoted_only_if_strictly_better(spark, tmp_path):
    def write_portfolio(name, is_risky):
        loans = [
            loan(
                id,
                int_rate=id % 20.0,
                issue_d=[None, date(2020, 5, 1), date(2023, 1, 1)][id % 3],
            )
            for id in range(120)
        ]
        loans = [
            row | {"loan_status": "Default"} if is_risky(row) else row for row in loans
        ]
        return write_parquet(tmp_path / f"{name}.parquet", loans, schema.LOANS)

    def predicts_high_rate_as_risky() -> bool:
        high_rate_df = frame(spark, [loan(1, int_rate=19.0)], schema.LOANS)
        return (
            DefaultModel.load(spark, location)
            .predict(high_rate_df)
            .first()[PROBABILITY]
            > 0.5
        )

    location = f"{tmp_path}/model"
    log = RunLog(spark, f"{tmp_path}/log")
    settings = ForestSettings(trees=20, max_depth=1)
    stale_loans = spark.read.parquet(
        write_portfolio("old", lambda row: row["int_rate"] < 5)
    )
    DefaultModel.fit(build_training_examples(stale_loans), settings).save(
        spark, location
    )
    loans_path = write_portfolio("new", lambda row: row["int_rate"] > 14)

    result = promotion.retrain_and_promote(spark, loans_path, location, log, settings)
    assert (result.promoted, result.candidate_auc, result.held_out.count()) == (
        True,
        1,
        40,
    )
    assert predicts_high_rate_as_risky()
    assert not promotion.retrain_and_promote(
        spark, loans_path, location, log, settings
    ).promoted
    assert collect_column_values(log.read(), "message", "id")[-1].endswith(
        "candidate AUC 1.0: not promoted"
    )
    promotion.roll_back_model(spark, location)
    assert not predicts_high_rate_as_risky()


def test_promotion_query_serves_model_with_higher_auc(spark, odd_dir):
    rows = queries.retrain_and_promote(spark, odd_dir).collect()
    current_auc, candidate_auc = (
        compute_pairwise_auc((row[LABEL], row[col_name]) for row in rows)
        for col_name in (promotion.CURRENT, promotion.CANDIDATE)
    )
    served_col = (
        promotion.CANDIDATE if candidate_auc > current_auc else promotion.CURRENT
    )
    assert {row.promoted for row in rows} == {candidate_auc > current_auc}
    assert all(row.served_probability == row[served_col] for row in rows)


def test_stress_results_match_scoring_shocked_loans(spark, location, model, small_dir):
    loans = load(spark, small_dir, "loans")
    expected = {}
    baseline_high_risk = {}
    for scenario, (rate_shift, income_factor) in STANDARD_SCENARIOS.items():
        shock = {
            "int_rate": F.col("int_rate") + rate_shift,
            "annual_inc": F.col("annual_inc") * income_factor,
        }
        for id, (features, probability) in collect_scores_by_id(
            model, loans.withColumns(shock)
        ).items():
            amount = features[0]
            grade = features[4]
            is_high = np.round(100 * probability, 2) > 50
            was_high = baseline_high_risk.setdefault(id, is_high)
            row = [
                1,
                amount,
                probability,
                amount * probability,
                is_high,
                is_high > was_high,
                is_high < was_high,
            ]
            expected[scenario, grade] = expected.get((scenario, grade), 0) + np.array(
                row
            )

    newly_high_risk = Counter()
    stress_df = run_stress_test(spark, location, get_table_path(small_dir, "loans"))
    for scenario, grade, *metrics in stress_df.collect():
        metrics[2] *= metrics[0]
        assert metrics == pytest.approx(expected.pop((scenario, grade)))
        newly_high_risk[scenario] += metrics[5]
    assert not expected and newly_high_risk["base"] == 0 < newly_high_risk["rate_up"]
