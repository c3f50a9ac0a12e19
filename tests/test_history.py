"""Histories and distributions that are carried from task to task."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from callsift.operators.contact_history import contact_features
from callsift.operators.drift import feature_drift
from callsift.operators.ingest import clean_contacts
from callsift.operators.outcome_history import outcome_history
from callsift.operators.outcomes import merge_outcomes
from tests.conftest import data_dir

START = datetime(2025, 3, 3)


@pytest.fixture
def many_tasks(spark):
    """Keep small shuffles apart, so that one client's calls reach over several tasks."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield spark
    spark.conf.set(name, before)


def plain_features(calls):
    found = {}
    for client in {c[1] for c in calls}:
        own = sorted((c for c in calls if c[1] == client), key=lambda c: (c[3], c[0]))
        for i, (row_id, _, campaign, at, _) in enumerate(own):
            first = next(j for j, c in enumerate(own) if c[2] == campaign)
            nth = sum(c[2] == campaign for c in own[:i + 1])
            last = own[first - 1] if first else None
            outcome = {"yes": "success", "no": "failure", None: "unknown"}[last[4]] if last else "nonexistent"
            found[row_id] = (nth, (at - last[3]).days if last else 999, first, outcome)
    return found


def test_a_client_over_many_tasks_keeps_one_history(many_tasks):
    # One client with most calls, in campaigns that end, go on and come back; some calls at the same time.
    calls = [(i, "heavy" if i % 5 else f"c{i % 3}", f"k{i // 90 if i % 7 else 0}", START + timedelta(hours=i * 7 // 3 * 2),
              ("yes", "no", None)[i % 3]) for i in range(900)]
    df = many_tasks.createDataFrame(calls, "row_id bigint, client_ref string, campaign_code string, called_at timestamp_ntz, y string")
    got = {r["row_id"]: tuple(r)[1:] for r in contact_features(df).collect()}
    assert got == plain_features(calls)
    assert contact_features(df.limit(0)).count() == 0


def test_drift_ranks_nan_above_all_numbers_and_keeps_large_integers_apart(many_tasks):
    nan = float("nan")
    schema = "n bigint, x double, c string"
    train = many_tasks.createDataFrame([(2**60, nan, "a"), (2**60 + 1, 0.0, "a"), (None, -0.0, "b"), (None, None, None)], schema)
    requests = many_tasks.createDataFrame([(2**60 + 1, nan, "b"), (2**60 + 1, nan, "d")], schema)
    got = {r["column_name"]: tuple(r)[1:] for r in feature_drift(train, requests, ("n", "x"), ("c",)).collect()}
    assert got == {"n": (2, 2, 0.5), "x": (3, 2, pytest.approx(2 / 3)), "c": (3, 2, pytest.approx(2 / 3))}
    empty = {r["column_name"]: tuple(r)[1:] for r in feature_drift(train, requests.limit(0), ("n",), ("c",)).collect()}
    assert empty == {"n": (2, 0, None), "c": (3, 0, None)}


def test_the_outcome_history_tells_what_was_known_at_any_time(many_tasks):
    spark, base = many_tasks, data_dir("sf0.001")
    raw, updates = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("contact_history", "outcome_updates"))
    # Versions that become invalid and valid again, and one record with very many reports, made up for the test.
    later = raw.filter("row_id % 50 = 0").withColumn("loaded_at", F.expr("loaded_at + interval 40 days"))
    raw = raw.unionByName(later.withColumn("age", F.lit(5).cast("bigint"))) \
        .unionByName(later.filter("row_id % 100 = 0").withColumn("loaded_at", F.expr("loaded_at + interval 40 days")))
    busy = updates.withColumn("row_id", F.lit(raw.agg(F.min("row_id")).first()[0]))
    updates = updates.unionByName(busy).persist()
    history = outcome_history(raw, updates).persist()
    rows = lambda df: sorted(map(tuple, df.select("row_id", "y").collect()), key=repr)
    for at in ("2025-02-01", "2025-08-15 12:00:00", "2026-05-01", "2030-01-01"):
        at = F.lit(at).cast("timestamp_ntz")
        known = merge_outcomes(clean_contacts(raw.filter(F.col("loaded_at") <= at)), updates.filter(F.col("received_at") <= at))
        assert rows(history.filter((F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at)))) == rows(known)
    periods = sorted(map(tuple, history.collect()), key=lambda r: r[:2])
    for a, b in zip(periods, periods[1:]):
        assert a[0] != b[0] or a[2] < b[1] or (a[2] == b[1] and a[3] != b[3])
