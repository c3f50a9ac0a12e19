"""Read the call tables with their declared schemas, and write keyed result tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from callsift.functions.text import quoted
from callsift.spec import LABEL, TABLE_SCHEMAS

SHUFFLED_ROWS = 250_000     # of a table, for one task after a shuffle
PARTITIONS = "spark.sql.shuffle.partitions"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table as Parquet; known tables get their declared types.

    A type drift in the files is then an error at read time instead of a
    silent change downstream.  So is a missing column, which Parquet would
    fill with nulls; only requests may come without their placeholder label.
    Columns that aren't declared keep their own type and place.
    """
    path = table_path(base_dir, name)
    declared = TABLE_SCHEMAS.get(name)
    if declared is None:
        return spark.read.parquet(path)
    stored = spark.read.parquet(path).schema
    types = {f.name: f for f in declared}
    missing = [c for c in types if c not in stored.names and (name, c) != ("scoring_requests", LABEL)]
    if missing:
        raise ValueError(f"{name} has no column {', '.join(missing)}")
    return spark.read.schema(T.StructType([types.get(f.name, f) for f in stored])).parquet(path)


@contextmanager
def partitions_for(table: DataFrame) -> Iterator[None]:
    """Jobs that run inside shuffle into at least one partition for every ``SHUFFLED_ROWS`` of ``table``.

    A session's fixed number would let each task's share grow with the table.
    """
    conf = table.sparkSession.conf
    before = conf.get(PARTITIONS)
    conf.set(PARTITIONS, max(int(before), -(-table.count() // SHUFFLED_ROWS)))
    try:
        yield
    finally:
        conf.set(PARTITIONS, before)


def write_keyed_table(df: DataFrame, path: str, key: str, partition_by=()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the stored table.

    Rows are sorted by ``key`` within each task, so every file's row groups
    cover narrow key ranges and a lookup by key skips most of them through
    the Parquet min/max statistics.  No extra shuffle is added: jobs write
    right after their aggregation by the key, which already placed each key
    in one task.  ``partition_by`` columns become folders, and the sort puts
    them first so the writer needs no sort of its own.

    Reading the result back gives later steps a plan that starts at the
    stored files, so a lost executor costs a re-read, not a re-run of the job.
    """
    order = [quoted(c) for c in partition_by] + [quoted(key)]
    writer = df.sortWithinPartitions(*order).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
