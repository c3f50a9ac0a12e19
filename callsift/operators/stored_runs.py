"""Stored predictions of past scoring runs and their pairing with true outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT = ("column_a", "value_a", "column_b", "value_b")


def latest_outputs(outputs: DataFrame) -> DataFrame:
    """One row per (run_id, row_id): latest ``scored_at``, ties to the greatest ``output_id``.

    A max-of-struct aggregation, so repeated scorings combine map-side.
    """
    latest = F.max(F.struct("scored_at", "output_id", "y_pred"))
    return (outputs.groupBy("run_id", "row_id").agg(latest.alias("_l"))
            .select("run_id", "row_id", "_l.output_id", "_l.y_pred", "_l.scored_at"))


def evaluation_pairs(outputs: DataFrame, truth: DataFrame, extra=()) -> DataFrame:
    """``(run_id, row_id, y, y_pred, extra...)`` for each run's latest non-null prediction
    of a record whose true outcome is known.

    ``truth`` holds ``row_id``, ``y`` and the ``extra`` columns; null outcomes
    are dropped.
    """
    preds = latest_outputs(outputs).filter(F.col("y_pred").isNotNull())
    known = truth.filter(F.col("y").isNotNull()).select("row_id", "y", *extra)
    return preds.join(known, "row_id").select("run_id", "row_id", "y", "y_pred", *extra)


def compare_runs(pairs: DataFrame) -> DataFrame:
    """Each two runs on the records that both predicted, from rows of ``evaluation_pairs``.

    A record's runs and predictions make a pattern.  Equal patterns are counted
    first, so pairs of runs are formed once a pattern, not once a record.
    """
    run = F.struct("run_id", "y_pred", (F.col("y") == F.col("y_pred")).alias("right"))
    patterns = (pairs.groupBy("row_id").agg(F.array_sort(F.collect_list(run)).alias("runs"))
                .filter(F.size("runs") > 1).groupBy("runs").agg(F.count(F.lit(1)).alias("records")))
    first = patterns.select("runs", "records", F.posexplode("runs").alias("at", "a"))
    both = first.select("records", "a", F.explode(F.slice("runs", F.col("at") + 2, F.size("runs"))).alias("b"))

    def total(condition) -> Column:
        return F.sum(F.when(condition, F.col("records")).otherwise(0)).cast("bigint")

    a, b = F.col("a.right"), F.col("b.right")
    return both.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(
        F.sum("records").cast("bigint").alias("common"), total(F.col("a.y_pred") == F.col("b.y_pred")).alias("agree"),
        total(a & b).alias("both_correct"), total(a & ~b).alias("only_a_correct"),
        total(~a & b).alias("only_b_correct"), total(~a & ~b).alias("neither_correct"))


def weak_segments(pairs: DataFrame, features) -> DataFrame:
    """Groups of one or two features' values in which a run errs more often than its wider groups.

    ``pairs`` are rows of ``evaluation_pairs`` with the columns ``features``.
    Every pair counts in the segment of each feature and of each two features;
    the counts combine before the shuffle.
    """
    def named(*columns: str) -> Column:
        parts = [p for c in columns for p in (F.lit(c), F.col(c))] + [F.lit(None).cast("string")] * (4 - 2 * len(columns))
        return F.struct(*[p.alias(n) for p, n in zip(parts, SEGMENT)])

    alone = [named(c) for c in features]
    twos = [named(a, b) for i, a in enumerate(features) for b in features[i + 1:]]
    # Pairs that agree in all features are counted first, so they are spread over the segments once.
    right = F.sum((F.col("y") == F.col("y_pred")).cast("bigint"))
    kinds = pairs.groupBy("run_id", *features).agg(F.count(F.lit(1)).alias("pairs"), right.alias("correct"))
    counted = (kinds.select("run_id", "pairs", "correct", F.inline(F.array(*alone, *twos))).groupBy("run_id", *SEGMENT)
               .agg(F.sum("pairs").alias("pairs"), F.sum("correct").alias("correct"))
               .withColumn("accuracy", F.col("correct") / F.col("pairs")))
    runs = kinds.groupBy("run_id").agg((F.sum("correct") / F.sum("pairs")).alias("of_run"))
    one = counted.filter("column_b is null")
    within = lambda side: one.select("run_id", F.col("column_a").alias(f"column_{side}"), F.col("value_a").alias(f"value_{side}"),
                                     F.col("accuracy").alias(f"of_{side}"))
    two = (counted.filter("column_b is not null").join(within("a"), ["run_id", "column_a", "value_a"])
           .join(within("b"), ["run_id", "column_b", "value_b"]))
    none = F.lit(None).cast("double")
    found = two.unionByName(one.withColumns({"of_a": none, "of_b": none})).join(runs, "run_id")
    lowest = F.least("of_run", "of_a", "of_b")      # skips nulls
    return found.filter(F.col("accuracy") < lowest).select(
        "run_id", *SEGMENT, "pairs", "correct", "accuracy",
        (F.col("pairs") * F.col("of_run") - F.col("correct")).alias("excess_errors"))
