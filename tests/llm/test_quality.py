"""Tests for quality rules, host-level filtering and the co-trained classifier."""

import random

import numpy as np
import pyarrow as pa
import pytest

from loanrisk.llm import queries
from loanrisk.llm.co_training import CoTrainingSettings
from loanrisk.llm.linear_model import fit_logistic, sigmoid
from loanrisk.llm.quality_classifier import classify_quality
from loanrisk.llm.quality_rules import (
    SIGNALS,
    fit_beta_prior,
    evaluate_documents,
    filter_by_rules,
)
from loanrisk.llm.views import build_feature_matrix, select_markers, text_view
from tests.llm import support
from tests.llm.support import NO_BROADCASTS, EDGE_CASE_TEXTS, make_documents, prose
from tests.support import (
    assert_same_rows,
    get_data_dir,
    frame,
    compute_pairwise_auc,
    collect_rows,
    setting,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_signals_match_reference_sql(spark, small_dir):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d\na b c a b c d\n \n \nx\r\nx",
        "a a a a",
        prose(1, 5_000),
    ]
    docs = make_documents(
        spark, edge_cases + [doc["text"] for doc in support.read_sample_rows(small_dir)]
    )
    evaluated = evaluate_documents(
        support.with_clashing_columns(docs, "kept", "n_docs")
    )
    actual = collect_rows(evaluated, "doc_id", *SIGNALS[:5], "base_failed")
    assert_same_rows(actual, support.run_reference_sql("rule_signals", docs))
    support.assert_keeps_clashing_columns(evaluated)


@pytest.mark.parametrize("broadcast_limit", [NO_BROADCASTS[1], 1 << 20])
def test_host_is_rejected_only_with_sufficient_evidence(spark, broadcast_limit):
    hosts = {f"site{n}.example": (20, n % 4) for n in range(12)}
    hosts |= {"https://WWW.spam.example:80/a": (2, 20), "spam.example": (1, 20)}
    hosts |= {"small.example": (1, 2), None: (1, 30)}
    rows = [
        (host, prose(n) if n < num_good else "buy now")
        for host, (num_good, num_bad) in hosts.items()
        for n in range(num_good + num_bad)
    ]
    sources, texts = zip(*rows)
    docs = make_documents(spark, texts, [None] * len(rows), sources)
    with setting(spark, NO_BROADCASTS[0], broadcast_limit):
        actual = collect_rows(filter_by_rules(docs), "source", "text")
    expected = [
        (host, text) for host, text in rows if "spam" not in str(host) and len(text) > 9
    ]
    assert_same_rows(actual, expected)


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 4_000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    counts = frame(
        spark, zip(sizes.tolist(), failures.tolist()), "n_docs long, n_failed long"
    )
    assert fit_beta_prior(counts) == pytest.approx((2, 8), rel=0.15)


def test_rule_query_keeps_high_quality_and_drops_low_quality_documents(
    spark, medium_dir
):
    results = {
        row.doc_id: row
        for row in queries.quality_rule_results(spark, medium_dir).collect()
    }
    labels = support.read_sample_rows(medium_dir, "labels")
    labels = [(results[label["doc_id"]], label["quality"]) for label in labels]
    assert not any(row.kept and row.base_failed for row in results.values())
    assert (
        np.mean([row.kept == quality for row, quality in labels if not row.base_failed])
        > 0.95
    )


def test_classifier_on_held_out_labels(spark):
    data_dir = get_data_dir("sf0.1")
    docs, labels = (
        queries.read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    train_labels = labels.where("doc_id % 3 > 0")
    _, scores = classify_quality(
        docs, train_labels, CoTrainingSettings(max_labelled=1500)
    )
    held_out = scores.join(labels.where("doc_id % 3 = 0"), "doc_id")
    labelled_scores = collect_rows(held_out, "quality", "quality_score")
    y_true, y_score = np.array(labelled_scores).T
    assert scores.count() == docs.count()
    assert compute_pairwise_auc(labelled_scores) > 0.9
    assert np.mean((y_score >= 0.5) == y_true) > 0.95
    assert y_score.mean() == pytest.approx(y_true.mean(), abs=0.03)

    is_good, is_toxic, is_kept = np.array(
        collect_rows(held_out, "quality", "toxic", "kept"), bool
    ).T
    assert is_kept[is_toxic].mean() < 0.1
    assert is_kept[is_good & ~is_toxic].mean() > 0.98


def test_markers_detect_inflected_word_in_long_text_despite_near_duplicates():
    # "Zorp" is a placeholder for a toxic word, with a different suffix each time.
    texts = [prose(n) + f" (Zorp{n}!)" * (n % 10 == 0) for n in range(400)]
    texts += [
        " ".join(f"copied{word}" for word in range(n, 500 + n)) for n in range(200)
    ]
    labels = np.array([n % 10 == 0 or n >= 400 for n in range(600)], int)
    markers = select_markers(text_view(pa.array(texts)), labels)
    filler = " ".join(map(str, range(20_000)))
    unseen = text_view(pa.array([f"{filler} zorp", f"{filler} zorpish"]))
    assert build_feature_matrix(unseen, markers)[:, -len(markers) :].sum(
        axis=1
    ).tolist() == [0, 1]


def test_co_training_generalizes_to_unlabelled_patterns(spark):
    # Labelled spam is all uppercase and from one source. Numeric spam and a second source are unlabelled.
    rng = random.Random(5)
    doc_types = [
        (1, "press", prose),
        (0, "spam", lambda n: prose(n).upper().replace(" ", "!! ")),
        (0, "spam", lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(80))),
        (0, "scam", lambda n: prose(n).upper().replace(" ", "!! ")),
    ]
    rows = [
        (quality, source, make_text(n))
        for n, (quality, source, make_text) in enumerate(doc_types * 200)
    ]
    qualities, sources, texts = zip(*rows)
    docs = make_documents(spark, texts, sources=sources)
    labels = frame(
        spark, [(n, qualities[n]) for n in range(600) if n % 4 < 2], LABELS_SCHEMA
    )

    def score_unlabelled_spam(num_rounds: int) -> np.ndarray:
        model, _ = classify_quality(
            docs, labels, CoTrainingSettings(num_rounds, confidence=0.9)
        )
        assert all(min(received.values()) > 0 for received in model.quality.received)
        scores = model.score(docs).orderBy("doc_id").collect()
        return np.array([scores[2].text_score, scores[3].metadata_score])

    baseline = score_unlabelled_spam(0)
    co_trained = score_unlabelled_spam(2)
    assert (baseline > 0.3).all() and (co_trained < 0.1).all()


def test_classifier_handles_edge_case_rows_and_invalid_labels(spark):
    docs = make_documents(
        spark, EDGE_CASE_TEXTS * 2, [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    )
    docs = support.with_clashing_columns(docs, "metadata")
    invalid_labels = [(1, None), (2, 7), (3, 0), (3, 1), (None, 1), (99, 0)]
    _, scores = classify_quality(docs, frame(spark, invalid_labels, LABELS_SCHEMA))
    assert collect_rows(scores, "quality_score", "kept") == [(0.5, True)] * docs.count()

    valid_labels = [(4, 1), (4, 1), (5, 1), (6, 0), (8, 0)]
    _, scores = classify_quality(
        docs,
        frame(spark, invalid_labels + valid_labels, LABELS_SCHEMA),
        CoTrainingSettings(1),
    )
    assert scores.where("quality_score between 0 and 1").count() == docs.count()


def test_learns_quality_and_toxicity_from_partially_overlapping_labels(spark):
    # "Zorp" is a placeholder for a toxic word.
    is_good = np.arange(400) % 2 == 0
    is_toxic = np.arange(400) % 5 == 0
    texts = [
        (prose(n) if is_good[n] else prose(n).upper().replace(" ", "!! "))
        + " zorp" * int(toxic)
        for n, toxic in enumerate(is_toxic)
    ]
    labels = [(n, int(is_good[n]), None) for n in range(150)]
    labels += [(n, 7, int(is_toxic[n])) for n in range(100, 300)]
    labels = frame(spark, labels, f"{LABELS_SCHEMA}, toxic int")
    _, scores = classify_quality(
        make_documents(spark, texts), labels, CoTrainingSettings(1)
    )
    expected = list(enumerate((is_good & ~is_toxic).tolist()))
    assert_same_rows(collect_rows(scores, "doc_id", "kept"), expected)


def test_logistic_fit_converges_with_collinear_features():
    rng = np.random.default_rng(3)
    matrix = np.tile(rng.random((5_000, 20), np.float32), 2)
    targets = rng.random(5_000) < matrix[:, 0]
    model = fit_logistic(matrix, targets, np.ones(5_000), penalty=0.1)
    gradient = (
        matrix.T @ (sigmoid(model.log_odds(matrix)) - targets) + 0.1 * model.weights
    )
    assert np.abs(gradient).max() < 1e-3


def test_empty_input_produces_empty_output(spark):
    assert evaluate_documents(make_documents(spark, [])).collect() == []
    assert (
        classify_quality(
            make_documents(spark, []), frame(spark, [(1, 1)], LABELS_SCHEMA)
        )[1].collect()
        == []
    )
