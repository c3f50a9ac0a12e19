"""A keyed table in buckets, of which an update rewrites only those that it touches.

A row's bucket is a hash of its key.  A commit names the current folders of each
bucket; folders are written once and never changed, so readers of an earlier
commit aren't disturbed and an update that was stopped leaves no trace.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.functions.text import quoted
from callsift.streaming import storage

BUCKETS = 16


@dataclass(frozen=True)
class BucketedTable:
    """One committed state of the table below ``root``."""

    spark: SparkSession
    root: str
    key: str
    number: int = 0
    buckets: int = BUCKETS
    folders: dict = field(default_factory=dict)     # bucket number, as text: its folders
    schema: str | None = None
    note: str | None = None                         # what the last commit has taken in

    def read(self, only=None) -> DataFrame | None:
        """The rows of all buckets, or of ``only`` some; None before the first commit."""
        if self.schema is None:
            return None
        schema = T.StructType.fromJson(json.loads(self.schema))
        paths = [p for b, own in self.folders.items() if only is None or int(b) in only for p in own]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def touched(self, rows: DataFrame) -> set[int]:
        """The buckets of the rows' keys."""
        return {r[0] for r in rows.select(self._bucket()).distinct().collect()}

    @property
    def unmerged(self) -> set[int]:
        """The buckets to which rows were added since they were last replaced."""
        return {int(b) for b, own in self.folders.items() if len(own) > 1}

    def replace(self, rows: DataFrame, touched: set[int], note: str | None = None) -> "BucketedTable":
        """Commit ``rows`` as the whole content of the ``touched`` buckets; the others keep their files."""
        return self._commit(rows, {b: own for b, own in self.folders.items() if int(b) not in touched}, note)

    def add(self, rows: DataFrame, note: str | None = None) -> "BucketedTable":
        """Commit ``rows`` beside what their buckets hold already."""
        return self._commit(rows, self.folders, note)

    def _commit(self, rows: DataFrame, kept: dict, note: str | None) -> "BucketedTable":
        folder = f"{self.root}/data/{self.number + 1}-{uuid.uuid4().hex[:8]}"
        # Each task writes to the buckets of its rows, so these aren't shuffled and a bucket may outgrow a task.
        rows.withColumn("_bucket", self._bucket()).write.partitionBy("_bucket").parquet(folder)
        written = {n.split("=")[1]: f"{folder}/{n}" for n in storage.list_names(self.spark, folder) if n.startswith("_bucket=")}
        folders = kept | {b: [*kept.get(b, []), p] for b, p in written.items()}
        done = BucketedTable(self.spark, self.root, self.key, self.number + 1, self.buckets, folders, rows.schema.json(), note)
        storage.write_text(self.spark, f"{self.root}/_commits/{done.number}", json.dumps(
            {c: getattr(done, c) for c in ("key", "number", "buckets", "folders", "schema", "note")}))
        return done

    def _bucket(self):
        return F.pmod(F.xxhash64(quoted(self.key)), F.lit(self.buckets)).cast("int")


def open_table(spark: SparkSession, root: str, key: str, buckets: int = BUCKETS) -> BucketedTable:
    """The newest commit below ``root``, or an empty table; a stored one keeps its number of buckets."""
    names = [int(n) for n in storage.list_names(spark, f"{root}/_commits") if n.isdigit()]
    if not names:
        return BucketedTable(spark, root, key, buckets=buckets)
    stored = json.loads(storage.read_text(spark, f"{root}/_commits/{max(names)}"))
    # Commits of earlier versions name a single folder for each bucket.
    stored["folders"] = {b: [own] if isinstance(own, str) else own for b, own in stored["folders"].items()}
    return BucketedTable(spark, root, **stored)
