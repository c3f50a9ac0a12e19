"""Draw the documents that look most like a target corpus, by hashed words and word pairs.

Each document is scored by how much likelier its features are in the target
texts than among all documents, plus a random term by its id, so that the
highest scores are a draw without replacement in which weight decides the odds.
The exact cut-off among all scores is found by medians: each task names the
median of its remaining keys, and the median of these, weighted by the number of
keys behind each, splits the keys so that a fixed part at least is settled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.text import quoted
from callsift.llm.sharding import number_within
from callsift.llm.tables import read_documents, stored
from callsift.llm.terms import terms
from callsift.llm.words import utf8

KEY = ("cost", "tie", "place")     # ascending: the highest score first, then the smallest id


@dataclass(frozen=True)
class Draw:
    """What is drawn, and by which features."""

    percent: int = 25
    least_words: int = 20
    longest_run: int = 2      # features are runs of 1 to this many words
    buckets: int = 10_000
    seed: int = 7


def feature_buckets(text: bytes, draw: Draw) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each of its features.

    A run's checksum goes on from that of the run without its last word.
    """
    words = terms(text)
    runs = list(map(crc32, words))
    found = [runs]
    spaced = [b" " + w for w in words]
    for n in range(1, draw.longest_run):
        runs = list(map(crc32, spaced[n:], runs))
        found.append(runs)
    return len(words), np.fromiter(chain(*found), np.int64, sum(map(len, found))) % draw.buckets


def bucket_counts(docs: DataFrame, text: str, draw: Draw) -> np.ndarray:
    """How many features of all texts fall into each bucket; a task sends one row a bucket at most."""
    def count(batches):
        import pyarrow as pa

        sums = np.zeros(draw.buckets, np.int64)
        for batch in batches:
            for t in utf8(batch.column(0)):
                sums += np.bincount(feature_buckets(t, draw)[1], minlength=draw.buckets)
        filled = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(sums[filled])], ["bucket", "n"])

    counts = np.zeros(draw.buckets, np.int64)
    for r in docs.select(quoted(text)).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the documents, one added to every count."""
    size = len(documents)
    s_all, t_all = int(documents.sum()) + size, int(target.sum()) + size
    return np.array([math.floor(1000 * math.log(((t + 1) * s_all) / ((s + 1) * t_all)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def _weighed(text: Column, gains: np.ndarray, draw: Draw) -> Column:
    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def weigh(texts):
        import pyarrow as pa

        rows = []
        for t in utf8(texts):
            n, found = feature_buckets(t, draw)
            rows.append((n, len(found), int(gains[found].sum()) // len(found) if len(found) else 0))
        columns = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["n_words", "n_features", "weight"])

    return weigh(text)


def chance(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on key and seed alone."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    u = (h.cast("bigint") + F.lit(0.5)) / F.lit(float(2**32))
    return F.floor(F.lit(-1000.0) * F.log(-F.log(u))).cast("bigint")


def _middle(keys: list[tuple], weights: list[int]) -> tuple:
    """The key at which half of the weight is reached."""
    half, order = (sum(weights) + 1) // 2, sorted(zip(keys, weights))
    for key, weight in order:
        half -= weight
        if half <= 0:
            return key
    return order[-1][0]


def _settled(keys: DataFrame, low: tuple, high: tuple, split: tuple):
    """For the keys in (low, split] and in (split, high]: how many each task has, with a middle one."""
    def halves(batches):
        import pyarrow as pa

        found = {True: ([], []), False: ([], [])}
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in range(3)]
            upto = lambda key: _at_most(columns, key)
            within = upto(high) & ~upto(low)
            lower = upto(split)
            for first in (True, False):
                rows = np.flatnonzero(within & (lower == first))
                if len(rows):
                    order = np.lexsort([c[rows] for c in reversed(columns)])
                    middle = rows[order[(len(rows) - 1) // 2]]
                    found[first][0].append(tuple(int(c[middle]) for c in columns))
                    found[first][1].append(len(rows))
        rows = [(first, sum(n), *_middle(keys, n)) for first, (keys, n) in found.items() if n]
        columns = list(zip(*rows)) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.bool_()), *[pa.array(c, pa.int64()) for c in columns[1:]]],
                                         ["first", "n", *KEY])

    return keys.mapInArrow(halves, "first boolean, n bigint, " + ", ".join(f"{c} bigint" for c in KEY)).collect()


def _at_most(columns: list[np.ndarray], key: tuple) -> np.ndarray:
    a, b, c = columns
    return (a < key[0]) | ((a == key[0]) & ((b < key[1]) | ((b == key[1]) & (c <= key[2]))))


def cutoff(keys: DataFrame, k: int, few: int = 10_000) -> tuple | None:
    """The k-th smallest of the distinct keys (columns ``KEY``, stored), or None where k is 0.

    Each pass settles an eighth of the remaining keys at least, as a task's
    middle key has a quarter of its keys on either side; the driver sees two
    rows a task.  When ``few`` keys remain, they are sorted.
    """
    if k <= 0:
        return None
    bottom, top = (-(2**63),) * 3, (2**63 - 1,) * 3
    low, high, split = bottom, top, top
    while True:
        found = _settled(keys, low, high, split)
        lower = sum(r["n"] for r in found if r["first"])
        if k <= lower:
            high, side = split, True
        else:
            low, side, k = split, False, k - lower
        left = [r for r in found if r["first"] == side]
        if not left:
            raise ValueError("there are fewer keys than asked for")
        if sum(r["n"] for r in left) <= few:
            break
        split = _middle([tuple(r[c] for c in KEY) for r in left], [r["n"] for r in left])
    rest = keys.filter(_upto(high) & ~_upto(low)).collect()
    return sorted(tuple(r[c] for c in KEY) for r in rest)[k - 1]


def _upto(key: tuple) -> Column:
    a, b, c = (F.col(name) for name in KEY)
    x, y, z = (F.lit(v).cast("bigint") for v in key)
    return (a < x) | ((a == x) & ((b < y) | ((b == y) & (c <= z))))


def resample(docs: DataFrame, key: str, text: str, target: DataFrame, draw: Draw = Draw(), keep=None) -> DataFrame:
    """``doc`` (the row's columns in ``keep``, or all), ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Every row is returned.  Those in ``keep`` are carried through the draw, so
    leave out the text where an id is enough to find a row again.
    ``key`` is an integer column; rows equal in it are drawn each for itself.
    ``target`` has a column ``text``.  Rows with fewer than ``least_words`` words
    are never drawn and, like those that aren't, have no rank.  A null text has
    no words, and a null key is drawn last among equal scores.
    """
    gains = bucket_gains(bucket_counts(docs, text, draw), bucket_counts(target, "text", draw))
    row = F.struct(*[quoted(c) for c in keep or docs.columns])
    weighed = docs.select(row.alias("doc"), quoted(key).alias("key"), _weighed(quoted(text), gains, draw).alias("found")).select(
        "doc", "key", "found.*", (F.col("found.weight") + chance(F.col("key"), draw.seed)).alias("score"))
    scored = stored(weighed.select(
        "*", (-F.col("score")).alias("cost"), F.coalesce("key", F.lit(2**63 - 1)).cast("bigint").alias("tie"),
        F.monotonically_increasing_id().alias("place")), "scored")
    long_enough = F.col("n_words") >= draw.least_words
    n = scored.filter(long_enough).count()
    last = cutoff(scored.filter(long_enough).select(*KEY), draw.percent * n // 100)
    drawn = long_enough & _upto(last) if last else F.lit(False)
    columns = ["doc", "n_words", "n_features", "weight", "score"]
    winners = scored.filter(drawn).repartitionByRange(*KEY).sortWithinPartitions(*KEY).select(*columns, F.lit(0).alias("all"))
    ranked = number_within(winners, "all", "rank").select(*columns, (F.col("rank") + 1).alias("rank"))
    return ranked.unionByName(scored.filter(~drawn).select(*columns, F.lit(None).cast("bigint").alias("rank")))


def draw_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's weight and score against the benchmark's texts, with the rank of the quarter that is drawn."""
    target = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    return resample(read_documents(spark, base_dir), "doc_id", "text", target, keep=["doc_id"]).select(
"doc.doc_id", "n_features", "weight", "score", "rank")
