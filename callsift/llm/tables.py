"""Stored intermediate tables and stable row keys, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.session import new_work_dir


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return the written table.

    Later steps start at the files, so a lost executor costs a re-read, and
    values such as generated ids stay as they were written.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table._written_to = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once nothing reads them any more."""
    for table in tables:
        spark, path = table.sparkSession, table._written_to
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``doc`` (the whole row as a struct), ``key`` (unique, the same in every plan) and ``path``, the row's file.

    The key is the row's place in its Parquet file, so no copy of the texts is
    needed to find a row again.  A table that isn't read straight from files
    is written first.  Packing the row keeps its columns, whatever their names,
    apart from those that an operator adds.
    """
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or "_metadata" in docs.columns or not docs.inputFiles():
        docs = stored(docs.select(F.struct("*").alias("doc")), "rows")
        row = F.col("doc")
    else:
        row = F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in docs.columns])
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(row.alias("doc"), place.alias("key"), F.col("_metadata.file_path").alias("path"))
