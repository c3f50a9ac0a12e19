"""The holdout split: exact size, repeatable, independent of order and partitioning."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from callsift.operators import split


def brute_force(keys, test_size=0.2, seed=42):
    ranked = sorted(keys, key=lambda k: (hashlib.md5(f"{seed}:{k}".encode()).hexdigest(), k))
    return set(ranked[:math.ceil(test_size * len(keys) - 1e-9)])


@pytest.mark.parametrize("n", [5, 49, 1000, 2503])
def test_exact_and_matches_brute_force(spark, n):
    keys = [i * 7919 - 13 for i in range(n)]
    df = spark.createDataFrame([(k, "x") for k in keys], "k bigint, v string")
    got = {r["k"] for r in split.holdout_split(df, "k").filter("is_test").collect()}
    assert got == brute_force(keys)
    assert len(got) == math.ceil(0.2 * n - 1e-9)


def test_refinement_levels(spark, monkeypatch):
    monkeypatch.setattr(split, "PREFIX_STEP", 1)
    keys = list(range(3000))
    df = spark.range(3000).withColumnRenamed("id", "k")
    got = {r["k"] for r in split.holdout_split(df, "k").filter("is_test").collect()}
    assert got == brute_force(keys)


def test_independent_of_partitioning_and_order(spark):
    df = spark.range(5000).withColumnRenamed("id", "k").withColumn("v", F.rand(1))
    a = {r["k"] for r in split.holdout_split(df.repartition(1), "k").filter("is_test").collect()}
    b = {r["k"] for r in split.holdout_split(df.repartition(7).orderBy("v"), "k")
         .filter("is_test").collect()}
    assert a == b and len(a) == 1000
    out = split.holdout_split(df, "k")
    assert out.count() == 5000


def test_rejects_bad_keys(spark):
    dup = spark.createDataFrame([(1,), (1,), (2,), (3,)], "k bigint")
    with pytest.raises(ValueError, match="more than once"):
        split.holdout_split(dup, "k")
    nulls = spark.createDataFrame([(1,), (None,), (2,), (3,)], "k bigint")
    with pytest.raises(ValueError, match="null"):
        split.holdout_split(nulls, "k")
    with pytest.raises(ValueError, match="empty"):
        split.holdout_split(spark.createDataFrame([(1,)], "k bigint"), "k")


def test_exact_ceiling():
    assert split.test_count(15000, 0.2) == 3000
    assert split.test_count(14122, 0.2) == 2825
    assert split.test_count(49, 0.2) == 10
