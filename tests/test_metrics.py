"""Metric edge cases: a class only predicted, a class never predicted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callsift.operators import metrics
from callsift.operators.metrics import served_accuracy
from callsift.operators.outcomes import settled_outcomes
from callsift.plans.model_jobs import score_new_records
from callsift.plans.model_jobs import served_accuracy as served_months
from tests.conftest import data_dir

PAIRS = [("a", "a"), ("a", "a"), ("a", "c"), ("b", "a"), ("b", "b"), ("d", "a")]


@pytest.fixture(scope="module")
def counts(spark):
    df = spark.createDataFrame(PAIRS, "y string, y_pred string")
    return metrics.pair_counts(df)


def test_class_report(counts):
    got = {r["label"]: r for r in metrics.class_report(counts).collect()}
    assert sorted(got) == ["a", "b", "c", "d"]
    expect = {"a": (0.5, 0.666667, 0.571429, 3), "b": (1.0, 0.5, 0.666667, 2),
              "c": (0.0, 0.0, 0.0, 0), "d": (0.0, 0.0, 0.0, 1)}
    for label, (p, r, f, s) in expect.items():
        row = got[label]
        assert row["precision"] == pytest.approx(p, abs=1e-6)
        assert row["recall"] == pytest.approx(r, abs=1e-6)
        assert row["f1"] == pytest.approx(f, abs=1e-6)
        assert row["support"] == s


def test_averages_and_accuracy(counts):
    report = metrics.class_report(counts)
    avgs = {r["average"]: r for r in metrics.report_averages(report).collect()}
    assert avgs["macro avg"]["precision"] == pytest.approx(0.375, abs=1e-6)
    assert avgs["macro avg"]["recall"] == pytest.approx(0.291667, abs=1e-6)
    assert avgs["macro avg"]["f1"] == pytest.approx(0.309524, abs=1e-6)
    assert avgs["weighted avg"]["precision"] == pytest.approx(0.583333, abs=1e-6)
    assert avgs["weighted avg"]["recall"] == pytest.approx(0.5, abs=1e-6)
    assert avgs["weighted avg"]["f1"] == pytest.approx(0.507937, abs=1e-6)
    acc = metrics.accuracy(counts).first()
    assert (acc["pairs"], acc["correct"], acc["accuracy"]) == (6, 3, 0.5)
    assert avgs["weighted avg"]["recall"] == pytest.approx(acc["accuracy"])


def test_confusion_matrix_is_square(counts):
    m = {(r["y"], r["y_pred"]): r["pairs"] for r in metrics.confusion_matrix(counts).collect()}
    assert len(m) == 16
    rows = {c: [m[(c, p)] for p in "abcd"] for c in "abcd"}
    assert rows == {"a": [2, 0, 1, 0], "b": [1, 1, 0, 0], "c": [0, 0, 0, 0], "d": [1, 0, 0, 0]}
    wide = {r["y"]: (r["a"], r["b"], r["c"], r["d"])
            for r in metrics.confusion_wide(metrics.confusion_matrix(counts)).collect()}
    assert wide["a"] == (2, 0, 1, 0)


def test_groups_are_independent(spark):
    df = spark.createDataFrame([("r1", "x", "x"), ("r2", "x", "y"), ("r2", "y", "y")],
                               "run string, y string, y_pred string")
    counts = metrics.pair_counts(df, ("run",))
    m = metrics.confusion_matrix(counts, ("run",)).collect()
    assert sorted((r["run"], r["y"], r["y_pred"], r["pairs"]) for r in m) == [
        ("r1", "x", "x", 1), ("r2", "x", "x", 0), ("r2", "x", "y", 1),
        ("r2", "y", "x", 0), ("r2", "y", "y", 1)]
    summary = {r["label"]: r for r in metrics.report_with_summary(metrics.pair_counts(df)).collect()}
    assert summary["accuracy"]["support"] == 3
    assert summary["accuracy"]["precision"] == pytest.approx(0.666667, abs=1e-6)


def test_served_predictions_meet_their_latest_outcome(spark):
    # Made-up requests: right, wrong, corrected later, reports that disagree, no report, useless reports.
    scored = spark.createDataFrame([(i, f"2026-0{1 + i // 4}-28 23:59:59", "yes" if i % 2 else "no") for i in range(9)],
                                   "request_id bigint, requested_at string, y_pred string") \
        .withColumn("requested_at", F.col("requested_at").cast("timestamp_ntz"))
    reports = [(0, " No", 1), (1, "NO ", 1), (2, "yes", 1), (2, "no\t", 2), (3, "yes", 5), (3, "no", 5), (3, "yes", 4),
               (4, None, 1), (5, "maybe", 9), (5, "yes", 3), (99, "yes", 1)]
    outcomes = settled_outcomes(spark.createDataFrame(reports * 2, "request_id bigint, y string, reported_at int"), "request_id")
    got = {str(r["month"]): tuple(r)[1:] for r in served_accuracy(scored, outcomes).collect()}
    assert got == {"2026-01-01": (4, 3, 0, 2, 2 / 3), "2026-02-01": (4, 1, 1, 1, 1.0), "2026-03-01": (1, 0, 0, 0, None)}


def test_requests_are_served_once_whatever_was_redelivered(spark):
    base = data_dir("sf0.001")
    rows = served_months(spark, base).collect()
    scored = score_new_records(spark, base).filter("status = 'scored'").count()
    assert sum(r["scored"] for r in rows) == scored
    assert all(r["correct"] <= r["with_outcome"] <= r["scored"] for r in rows)
    assert sum(r["correct"] for r in rows) >= 0.65 * sum(r["with_outcome"] for r in rows)
