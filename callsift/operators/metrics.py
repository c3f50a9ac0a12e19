"""Classification metrics from one table of pair counts.

Every metric is derived from ``counts``: ``(group..., y, y_pred, pairs)``, the
result of one partial-then-final aggregation of the evaluated rows, which has
at most (groups x classes^2) rows.  A group's class set is the sorted union
of its true and predicted labels.  A ratio with a zero denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when ``den`` is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def pair_counts(pairs: DataFrame, groups=(), y: str = "y", y_pred: str = "y_pred") -> DataFrame:
    g = [F.col(c) for c in groups]
    return (pairs.groupBy(*g, F.col(y).alias("y"), F.col(y_pred).alias("y_pred"))
            .agg(F.count(F.lit(1)).alias("pairs")))


def accuracy(counts: DataFrame, groups=()) -> DataFrame:
    """``(groups..., pairs, correct, accuracy)``."""
    agg = (counts.groupBy(*groups)
           .agg(F.sum("pairs").cast("bigint").alias("pairs"),
                F.sum(F.when(F.col("y") == F.col("y_pred"), F.col("pairs")).otherwise(0))
                .cast("bigint").alias("correct")))
    return agg.withColumn("accuracy", ratio(F.col("correct"), F.col("pairs")))


def class_report(counts: DataFrame, groups=()) -> DataFrame:
    """``(groups..., label, precision, recall, f1, support, predicted)`` per class.

    Each count row contributes to its true class (support, tp) and to its
    predicted class (predicted), so the class set is exactly the union of the
    two sides, with no cross product.
    """
    g = list(groups)
    as_true = counts.select(*g, F.col("y").alias("label"),
                            F.col("pairs").alias("support"), F.lit(0).cast("bigint").alias("predicted"),
                            F.when(F.col("y") == F.col("y_pred"), F.col("pairs")).otherwise(0)
                            .cast("bigint").alias("tp"))
    as_pred = counts.select(*g, F.col("y_pred").alias("label"),
                            F.lit(0).cast("bigint").alias("support"), F.col("pairs").alias("predicted"),
                            F.lit(0).cast("bigint").alias("tp"))
    per = (as_true.unionByName(as_pred).filter(F.col("label").isNotNull())
           .groupBy(*g, "label")
           .agg(F.sum("tp").alias("tp"), F.sum("predicted").cast("bigint").alias("predicted"),
                F.sum("support").cast("bigint").alias("support")))
    return per.select(*g, "label",
                      ratio(F.col("tp"), F.col("predicted")).alias("precision"),
                      ratio(F.col("tp"), F.col("support")).alias("recall"),
                      ratio(2 * F.col("tp"), F.col("predicted") + F.col("support")).alias("f1"),
                      "support", "predicted")


def report_averages(report: DataFrame, groups=()) -> DataFrame:
    """'macro avg' and 'weighted avg' rows of a class report."""
    g = list(groups)
    tot = F.sum("support")

    def weighted(m: str) -> Column:
        return F.when(tot == 0, F.lit(0.0)).otherwise(F.sum(F.col(m) * F.col("support")) / tot)

    agg = report.groupBy(*g).agg(
        F.avg("precision").alias("m_p"), F.avg("recall").alias("m_r"), F.avg("f1").alias("m_f"),
        weighted("precision").alias("w_p"), weighted("recall").alias("w_r"),
        weighted("f1").alias("w_f"), tot.cast("bigint").alias("support"))
    return agg.select(*g, F.expr(
        "stack(2, 'macro avg', m_p, m_r, m_f, 'weighted avg', w_p, w_r, w_f) "
        "AS (average, precision, recall, f1)"), "support")


def class_sets(counts: DataFrame, groups=()) -> DataFrame:
    """``(groups..., classes)``: the sorted class set of each group, as an array."""
    g = list(groups)
    labels = (counts.select(*g, F.col("y").alias("c"))
              .unionByName(counts.select(*g, F.col("y_pred").alias("c")))
              .filter(F.col("c").isNotNull()))
    return labels.groupBy(*g).agg(F.array_sort(F.collect_set("c")).alias("classes"))


def confusion_matrix(counts: DataFrame, groups=()) -> DataFrame:
    """``(groups..., y, y_pred, pairs)``: every (true, predicted) pair of the class set.

    The grid is built from each group's class array (bounded by the number of
    classes), then the counts are left-joined onto it; missing cells are 0.
    """
    g = list(groups)
    grid = (class_sets(counts, g)
            .select(*g, F.explode("classes").alias("y"), "classes")
            .select(*g, "y", F.explode("classes").alias("y_pred")))
    return (grid.join(counts, g + ["y", "y_pred"], "left")
            .select(*g, "y", "y_pred", F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs")))


def confusion_wide(matrix: DataFrame, groups=(), classes=None) -> DataFrame:
    """One row per group and true class, one bigint column per predicted class.

    ``classes`` fixes the column set (sorted); by default it is the union of
    all groups' classes, since each becomes a column.
    """
    g = list(groups)
    if classes is None:
        classes = sorted(r[0] for r in matrix.select("y_pred").distinct().collect())
    wide = matrix.groupBy(*g, "y").pivot("y_pred", list(classes)).agg(F.sum("pairs"))
    return wide.select(*g, "y", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias(c)
                                  for c in classes])


def report_with_summary(counts: DataFrame) -> DataFrame:
    """Class rows, then 'accuracy', 'macro avg' and 'weighted avg' rows.

    The accuracy row repeats accuracy in all three metric columns and carries
    the number of evaluated rows as support.
    """
    report = class_report(counts)
    acc = accuracy(counts).select(F.lit("accuracy").alias("label"),
                                  F.col("accuracy").alias("precision"),
                                  F.col("accuracy").alias("recall"),
                                  F.col("accuracy").alias("f1"),
                                  F.col("pairs").alias("support"))
    avgs = report_averages(report).select(F.col("average").alias("label"),
                                          "precision", "recall", "f1", "support")
    return (report.select("label", "precision", "recall", "f1", "support")
            .unionByName(acc).unionByName(avgs))


def served_accuracy(scored: DataFrame, outcomes: DataFrame, key: str = "request_id") -> DataFrame:
    """Predictions by month that proved right, among those whose outcome is known.

    ``scored`` holds the key, ``requested_at`` and ``y_pred``, one row a request;
    ``outcomes`` the key and ``y``.  Requests without an outcome count as scored only.
    """
    met = scored.join(outcomes, key, "left")
    known, right = F.count("y"), F.count(F.when(F.col("y") == F.col("y_pred"), 1))
    return met.groupBy(F.date_trunc("month", "requested_at").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("scored"), known.alias("with_outcome"), F.count(F.when(F.col("y") == "yes", 1)).alias("actual_yes"),
        right.alias("correct"), F.when(known > 0, right / known).alias("accuracy"))
