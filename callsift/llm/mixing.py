"""Mixing sources to target weights by repeating whole documents.

Words are added up by source; a source's rate is its target over its words.
Each document is taken ``floor(rate)`` times, and once more if a number drawn
from its hash is below its source's limit.  The rest of the rate would be that
limit if all documents were short.  As a few long ones can decide a source's
total, the limit stands where the words below it come nearest to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm.tables import discard, read_documents, stored
from callsift.operators.ordered import running_totals, sorted_rows

MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, most: float = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on in turn.
    Together they get as many words as there are.  Nobody gets more than
    ``most`` times its own words; what is above that goes to the others by
    weight, until nobody is above.  The table has a row for each source.
    """
    sums = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.lit(1).alias("nth")), "sources")
    ranked = running_totals(sorted_rows(sums, [F.col("source").asc_nulls_last()]), [], ["nth"])
    sums = stored(ranked.select("source", "source_size", ((F.col("nth") - 1) % 3 + 1).alias("weight")), "weights")
    limit = F.col("source_size") * F.lit(float(most))
    total = sums.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0
    while True:
        full = limit <= F.col("weight") * F.lit(share)
        taken, weight = sums.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (taken or 0.0)) / weight if weight else share
        if higher <= share:
            break
        share = higher
    return sums.select("source", "source_size", F.least(limit, F.col("weight") * F.lit(share)).alias("target"))


def with_limits(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """``targets`` plus ``whole``, the copies that each document gets, and ``limit``, below which it gets another.

    ``sizes`` has ``source``, ``size`` and ``drawn``, a number of 32 bits.  Words
    are added up by the upper half of these bits, then by the lower half where
    the goal lies, so no task holds more than 65,536 sums of a source.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = stored(targets.select("*", F.floor(rate).alias("whole"), ((rate - F.floor(rate)) * F.col("source_size")).alias("goal")), "targets")
    found = targets.select(F.col("source").alias("_of"), "goal", F.lit(0).alias("part"), F.lit(0).alias("below"))
    for shift in (16, 0):
        own = found.withColumnRenamed("part", "upper")
        inside = sizes.join(own, F.col("source").eqNullSafe(F.col("_of"))).filter(F.shiftright("drawn", shift + 16) == F.col("upper"))
        sums = inside.groupBy("source", "goal", "below", F.shiftright("drawn", shift).alias("part")).agg(F.sum("size").alias("n"))
        upto = F.col("below") + F.sum("n").over(Window.partitionBy("source").orderBy("part"))
        passed = sums.withColumn("upto", upto).filter("upto > goal")
        first = passed.groupBy("source", "goal").agg(F.min(F.struct("part", (F.col("upto") - F.col("n")).alias("below"), "upto")).alias("first"))
        found = stored(first.select(F.col("source").alias("_of"), "goal", "first.*"), "limits")
    nearer = F.col("part") + F.when(F.col("upto") - F.col("goal") < F.col("goal") - F.col("below"), 1).otherwise(0)
    found = found.select("_of", F.when(F.col("goal") > 0, nearer).otherwise(0).alias("limit"))
    return (targets.join(found, F.col("source").eqNullSafe(F.col("_of")), "left")
            .select("source", "source_size", "target", "whole", F.coalesce("limit", F.lit(0)).alias("limit")))


def with_copies(docs: DataFrame, size: Column, source: Column, identity: list[Column], seed: int = 0) -> DataFrame:
    """``docs`` plus ``source``, ``size``, ``source_size``, ``target`` and ``copies``; it has none of these names.

    Reruns agree, and documents of equal ``identity`` are taken alike.  Of a
    source with a single document, that one is taken as often as comes nearest
    to the target, which can be never.
    """
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 32)
    sized = docs.select("*", source.alias("source"), size.alias("size"), drawn.alias("_drawn"))
    narrow = stored(sized.select("source", "size", F.col("_drawn").alias("drawn")), "sizes")
    own = stored(with_limits(source_targets(narrow), narrow), "rates").withColumnRenamed("source", "_of")
    discard(narrow)
    copies = F.col("whole") + F.when(F.col("_drawn") < F.col("limit"), 1).otherwise(0)
    return (sized.join(own, F.col("source").eqNullSafe(F.col("_of"))).withColumn("copies", copies)
            .drop("_of", "_drawn", "whole", "limit"))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document, its words, its source's words and target, and the words that the mix takes of it.

    A null text has no words; null sources form one source.  An empty table
    gives an empty result.
    """
    text = F.col("text")
    sizes = stored(read_documents(spark, base_dir).select(
        "doc_id", F.xxhash64("text").alias("content"), F.col("source").alias("origin"),
        word_count(text).alias("n_words")), "sizes")
    mixed = with_copies(sizes, F.col("n_words"), F.col("origin"), [F.col("doc_id"), F.col("content")])
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).cast("bigint").alias("taken"))
