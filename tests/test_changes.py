"""Tests for updating stored loans and marts from late, replayed and interrupted change batches."""

from collections import Counter

import pytest

from loanrisk import schema
from loanrisk.operators.scaling import BROADCAST_LIMIT_SETTING, split_by_ids
from loanrisk.plans import incremental
from loanrisk.plans.incremental import IncrementalMart
from loanrisk.queries.definitions import load_sql_definitions
from loanrisk.queries.folder import load
from loanrisk.sources.tables import read_table, replace_table
from tests.support import (
    Stopped,
    assert_matches_sql,
    make_change_record,
    frame,
    loan,
    collect_rows,
    setting,
    stop,
)


def make_changes_df(spark, *changes):
    return frame(spark, changes, schema.LOAN_CHANGES)


@pytest.fixture
def mart(spark, tmp_path):
    mart = IncrementalMart(spark, str(tmp_path))
    loans = [loan(1, loan_amnt=1.25), loan(2, loan_amnt=1e300), loan(3, grade="B")]
    mart.start_from(frame(spark, loans, schema.LOANS))
    return mart


def collect_exposures(mart):
    return sorted(collect_rows(mart.read(), "grade", "loan_count", "total_exposure"))


def test_applying_a_batch_is_idempotent(spark, mart):
    for _ in range(2):
        mart.apply(
            make_changes_df(
                spark, make_change_record(1, 3, day=1, grade="C", loan_amnt=None)
            )
        )
        assert collect_exposures(mart) == [("A", 2, 1e300), ("C", 1, None)]


def test_deleting_a_large_loan_preserves_exposure_precision(spark, mart):
    mart.apply(make_changes_df(spark, make_change_record(1, 2, day=1, is_deleted=True)))
    assert collect_exposures(mart) == [("A", 1, 1.25), ("B", 1, 10000)]


@pytest.mark.parametrize("step", [(incremental, "risk_by_grade")])
def test_mart_resumes_interrupted_batch(spark, mart, monkeypatch, step):
    changes_df = make_changes_df(
        spark,
        *[make_change_record(n, 10 + n, day=1, grade="B") for n in (1, 2, 3, 4, 5)]
    )
    mart.catch_up(changes_df.where("change_id = 1"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(*step, stop)
        mart.catch_up(changes_df.where("change_id <= 3"), batches=1)
    assert (mart.applied_batches(), collect_exposures(mart)[1]) == (1, ("B", 2, 20000))

    mart.catch_up(changes_df, batches=1)
    assert (mart.applied_batches(), collect_exposures(mart)[1]) == (3, ("B", 6, 60000))


def test_out_of_order_and_replayed_batches_match_full_rebuild(spark, odd_dir, tmp_path):
    mart = IncrementalMart(spark, str(tmp_path))
    changes_df = load(spark, odd_dir, "loan_changes")
    mart.start_from(load(spark, odd_dir, "loans"))
    for predicate in (
        "change_id > 200",
        "change_id % 2 = 0",
        "change_id > 200",
        "change_id % 2 = 1",
    ):
        mart.catch_up(changes_df.where(predicate), batches=1)
    assert mart.applied_batches() == 3
    assert_matches_sql(
        mart.read(), odd_dir, load_sql_definitions()["mart_incremental_refresh"]
    )


@pytest.mark.parametrize(
    "limit", [-1, 500, 10**6], ids=["full bitmap", "sparse bitmap", "ids"]
)
def test_split_by_ids_is_exact_at_any_broadcast_limit(spark, limit):
    ids = [None, None, 7, 8, 2**62, *range(-500, 500)]
    lookup_ids = range(-700, 700, 7)
    input_df = frame(spark, [(id,) for id in ids], "id bigint")
    lookup_df = frame(spark, [(id,) for id in [None, 7, *lookup_ids]], "id int")
    with setting(spark, BROADCAST_LIMIT_SETTING, limit):
        matched_df, unmatched_df = split_by_ids(input_df, lookup_df)
    assert Counter(collect_rows(matched_df)) == Counter(
        (id,) for id in ids if id in lookup_ids
    )
    assert Counter(collect_rows(unmatched_df)) == Counter(
        (id,) for id in ids if id not in lookup_ids
    )
