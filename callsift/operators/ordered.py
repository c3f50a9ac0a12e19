"""Rows in order over many tasks, and totals carried from one task to the next.

A window that runs through all rows of a group puts the whole group in one
task.  Here the rows are sorted over many tasks and stored with the number of
their task.  Windows then run within a task's share of a group, and what the
tasks before have seen comes from a table with one row for each group and task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.session import new_work_dir


def sorted_rows(df: DataFrame, order, purpose: str = "sorted") -> DataFrame:
    """``df`` stored in the order of the columns ``order``, with each row's ``task`` and ``place``.

    Both grow with the order, and ``place`` is unique.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, purpose)
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("place")).write.parquet(path))
    return spark.read.parquet(path)


def within_task(by, order: str = "place") -> Window:
    """The window over a task's share of each group, in order."""
    return Window.partitionBy("task", *by).orderBy(order)


def earlier_tasks(by) -> Window:
    """The window over the tasks before, for rows of one group and task each."""
    return Window.partitionBy(*by).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)


def join_carried(rows: DataFrame, carried: DataFrame, by) -> DataFrame:
    """``rows`` with the other columns of ``carried`` for their group and task, null where it has none.

    Null groups match each other.
    """
    keys = [*by, "task"]
    named = carried.select(*[F.col(k).alias(f"_of_{k}") for k in keys], *[c for c in carried.columns if c not in keys])
    same: Column = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return rows.join(named, same, "left").drop(*[f"_of_{k}" for k in keys])


def running_totals(rows: DataFrame, by, columns) -> DataFrame:
    """``rows`` of ``sorted_rows`` with ``columns`` replaced by their sums up to and including each row."""
    shares = rows.groupBy(*by, "task").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    before = shares.select(*by, "task", *[F.sum(f"_{c}").over(earlier_tasks(by)).alias(f"_{c}") for c in columns])
    upto = within_task(by).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({c: F.sum(c).over(upto) for c in columns})
    return (join_carried(summed, before.filter(F.col(f"_{columns[0]}").isNotNull()), by)
            .withColumns({c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in columns})
            .drop(*[f"_{c}" for c in columns]))
