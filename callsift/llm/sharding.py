"""Rendezvous hashing: each record goes to the weighted shard with its highest score.

A shard's score for a record depends on that record and shard alone, so a new
shard takes some records into itself and moves no others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm.tables import read_documents, stored

SHARDS = 40


def _score(key: Column, shard: int, weight: float) -> Column:
    """``-weight / ln(u)``, with ``u`` in (0, 1) drawn from the hash of key and shard."""
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return F.lit(-float(weight)) / F.log(u)


def best_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of a record; shards get records in proportion to their weights.

    Records with a null key share one shard.  A weight of 0 closes a shard.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative, and one must be above 0")
    open_ones = [(i, w) for i, w in enumerate(weights) if w > 0]
    ranked = F.array(*[F.struct(_score(key, i, w).alias("score"), F.lit(i).alias("shard")) for i, w in open_ones])
    return F.array_max(ranked)["shard"]


def number_within(df: DataFrame, group: str, name: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large a group is.

    Rows are counted by group and task first; a row's number is its place
    within its task's share plus the rows of the tasks before.  So no task
    sorts more of a group than one task wrote.  ``df`` has no columns
    ``_task`` and ``_row``.
    """
    rows = stored(df.select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_row")),
                  "numbered")
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shares = (rows.groupBy(group, "_task").agg(F.count("*").alias("_n"))
              .select(F.col(group).alias("_group"), F.col("_task").alias("_of"),
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    own = F.row_number().over(Window.partitionBy(group, "_task").orderBy("_row")) - 1
    numbered = rows.withColumn("_own", own)
    return (numbered.join(shares, (numbered[group] == shares["_group"]) & (numbered["_task"] == shares["_of"]))
            .select(*df.columns, (F.col("_before") + F.col("_own")).cast("bigint").alias(name)))


def assign_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 equal shards by ``doc_id``, with the shard each would have among 41.

    ``size`` is the text's bytes plus 16 for the record's own fields; a null
    text has none.  ``slot`` numbers a shard's documents from 0.  Repeated ids
    share a shard, each row with a slot of its own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    weights = [1.0] * SHARDS
    placed = read_documents(spark, base_dir).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        best_shard(F.col("doc_id"), weights).alias("shard"),
        best_shard(F.col("doc_id"), [*weights, 1.0]).alias("grown_shard"))
    return number_within(placed, "shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
