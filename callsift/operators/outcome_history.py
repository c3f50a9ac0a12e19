"""Which outcome of each call was known at what time.

A record's state at any time follows from three maxima over what had arrived by
then: its latest version, and the two that summarise its latest reports.  So the
history is a running maximum over arrivals, which are sorted over many tasks; a
record with very many reports may reach over several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift.operators.ingest import validated_versions
from callsift.operators.ordered import earlier_tasks, join_carried, sorted_rows, within_task
from callsift.operators.outcomes import valid_updates

RECORD = ("row_id",)
STATE = ("version", "says_yes", "says_no")


def arrivals(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """``(row_id, at)`` and the greatest of each ``STATE`` column among what arrived at that time."""
    versions = validated_versions(raw).select("row_id", F.col("loaded_at").alias("at"), F.struct("loaded_at", "reason", "y").alias("version"))
    says = lambda y: F.struct("reported_at", (F.col("y") == y).alias("said"))
    reports = valid_updates(updates).select("row_id", F.col("received_at").alias("at"), says("yes").alias("says_yes"), says("no").alias("says_no"))
    return versions.unionByName(reports, allowMissingColumns=True).groupBy("row_id", "at").agg(*[F.max(c).alias(c) for c in STATE])


def outcome_history(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """``(row_id, known_from, known_until, y)``: each unbroken period in which a clean record had one outcome.

    ``known_until`` is null for the current one.  A record has no period
    before its first version arrives or while its current one is invalid.
    """
    rows = sorted_rows(arrivals(raw, updates), ("row_id", "at"), "arrivals")
    shares = rows.groupBy(*RECORD, "task").agg(*[F.max(c).alias(c) for c in STATE], F.count(F.lit(1)).alias("n"))
    earlier = earlier_tasks(RECORD)
    carried = shares.select(*RECORD, "task", *[F.max(c).over(earlier).alias(f"{c}_before") for c in STATE],
                            F.sum("n").over(earlier).alias("n")).filter("n is not null").drop("n")
    upto = within_task(RECORD).rowsBetween(Window.unboundedPreceding, 0)
    running = join_carried(rows.withColumns({c: F.max(c).over(upto) for c in STATE}), carried, RECORD)
    version, yes, no = (F.greatest(c, f"{c}_before") for c in STATE)        # skips nulls
    settled = F.coalesce(yes["said"] != no["said"], F.lit(False))
    y = F.when(settled, F.when(yes["said"], "yes").otherwise("no")).otherwise(version["y"])
    state = F.when(version.isNotNull() & version["reason"].isNull(), F.struct(y.alias("y")))
    known = running.select("row_id", "at", "task", "place", state.alias("state"))

    # Most arrivals change nothing; what is left of a record are its changes.
    def changes(df: DataFrame, window) -> DataFrame:
        first = F.row_number().over(window) == 1
        return (df.withColumns({"first": first, "last_state": F.lag("state").over(window)})
                .filter(F.col("first") | ~F.col("state").eqNullSafe(F.col("last_state"))).drop("first", "last_state"))

    record = Window.partitionBy(*RECORD).orderBy("at")
    changed = changes(changes(known, within_task(RECORD)), record)
    return (changed.withColumn("known_until", F.lead("at").over(record)).filter("state is not null")
            .select("row_id", F.col("at").alias("known_from"), "known_until", "state.y"))
