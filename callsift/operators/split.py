"""Exact, repeatable, partition-independent holdout split.

Each key gets a pseudo-random rank ``h = md5(seed ':' key)``; the test part is
the ``ceil(test_size * n)`` keys with the smallest ``(h, key)``.  Membership
therefore depends only on the seed and the set of keys, never on row order,
labels or partitioning.

Finding the cut-off without sorting the whole table: count keys by a 12-bit
prefix of ``h`` (at most 4,096 groups reach the driver), find the group that
holds the k-th key, and do the same inside it with the next 12 bits.  The md5
ranks are uniform, so the last group holds about one key in 16 million, and it
alone is collected and sorted.
"""

from __future__ import annotations

from fractions import Fraction
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.text import quoted

PREFIX_STEP = 3          # hex digits (12 bits) added per refinement level
LEVELS = 2


def split_rank(key: str, seed: int) -> Column:
    """The 32-hex-digit md5 rank of a key under a seed."""
    return F.md5(F.concat(F.lit(f"{seed}:"), quoted(key).cast("string")))


def test_count(n: int, test_size: float) -> int:
    """``ceil(test_size * n)``, computed exactly in rational arithmetic."""
    return math.ceil(Fraction(str(test_size)) * n)


def check_keys(df: DataFrame, key: str, features=()) -> int:
    """Number of rows; raises on null or repeated keys, or null features.

    Null or repeated keys would break the exact sizes; null features would
    fail the encoder in the middle of fitting.  One aggregation pass; when
    ``df`` is already partitioned by the key it needs no shuffle.
    """
    any_null = F.lit(False)
    for c in features:
        any_null = any_null | quoted(c).isNull()
    stats = (df.groupBy(quoted(key).alias("_k"))
             .agg(F.count(F.lit(1)).alias("c"),
                  F.sum(any_null.cast("int")).alias("nf"))
             .agg(F.sum("c").alias("n"),
                  F.sum(F.when(F.col("c") > 1, 1).otherwise(0)).alias("dups"),
                  F.sum(F.when(F.col("_k").isNull(), F.col("c")).otherwise(0)).alias("nulls"),
                  F.sum("nf").alias("null_features"))
             .collect()[0])
    n = int(stats["n"] or 0)
    if stats["nulls"]:
        raise ValueError(f"{stats['nulls']} rows have a null {key}; the split needs a key")
    if stats["dups"]:
        raise ValueError(f"{stats['dups']} values of {key} occur more than once")
    if stats["null_features"]:
        raise ValueError(f"{stats['null_features']} rows have a null feature")
    return n


def find_cutoff(ranked: DataFrame, key: str, k: int) -> tuple[str, object]:
    """The ``(rank, key)`` of the k-th smallest key, by prefix refinement."""
    prefix, remaining = "", k
    for level in range(1, LEVELS + 1):
        hist = (ranked.filter(F.col("_h").startswith(prefix))
                .groupBy(F.substring("_h", 1, level * PREFIX_STEP).alias("p"))
                .agg(F.count(F.lit(1)).alias("c")).collect())
        for row in sorted(hist, key=lambda r: r["p"]):
            if row["c"] >= remaining:
                prefix = row["p"]
                break
            remaining -= row["c"]
        else:
            raise RuntimeError("split histogram does not cover the requested rank")
    candidates = ranked.filter(F.col("_h").startswith(prefix)).select("_h", quoted(key).alias("_k")).collect()
    candidates.sort(key=lambda r: (r["_h"], r["_k"]))
    chosen = candidates[remaining - 1]
    return chosen["_h"], chosen["_k"]


def holdout_split(df: DataFrame, key: str = "row_id", test_size: float = 0.2,
                  seed: int = 42, features=()) -> DataFrame:
    """``df`` with a boolean ``is_test``: exactly ``ceil(test_size * n)`` rows true.

    Raises on null or repeated keys, on null ``features``, and when either
    part would be empty.
    """
    n = check_keys(df, key, features)
    k = test_count(n, test_size)
    if k <= 0 or k >= n:
        raise ValueError(f"a split of {n} rows with test_size={test_size} leaves a part empty")
    ranked = df.select(quoted(key), split_rank(key, seed).alias("_h"))
    cut_h, cut_k = find_cutoff(ranked, key, k)
    h = split_rank(key, seed)
    is_test = (h < F.lit(cut_h)) | ((h == F.lit(cut_h)) & (quoted(key) <= F.lit(cut_k)))
    return df.withColumn("is_test", is_test)
