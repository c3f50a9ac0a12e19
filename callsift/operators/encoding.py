"""Category vocabularies, one-hot encoding and the assembled feature vector.

The vocabulary of each categorical column is its distinct non-null values in
ascending code-point order (Spark compares strings by UTF-8 bytes, which is
the same order).  It is computed by a distributed distinct and stays a table:
values are encoded by joining with it.

The encoded vector has the numeric features first (as doubles, unscaled),
then one block per categorical column with one slot per vocabulary value.
Two policies handle values outside the vocabulary (and nulls):

* ``error``: encoding fails;
* ``ignore``: the value gets an all-zero block of unchanged width.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.functions.text import normalize_text, quoted
from callsift.operators.ingest import unpivot
from callsift.session import new_work_dir
from callsift.spec import FeatureSpec

POLICIES = ("error", "ignore")
SMALL_WIDTH = 100_000       # values of a column that every task can hold


def category_values(df: DataFrame, categorical) -> DataFrame:
    """Distinct ``(column_name, value)`` pairs with their record counts, nulls left out."""
    long = unpivot(df, [], list(categorical))
    return (long.filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("records")))


def vocabulary_frame(df: DataFrame, categorical) -> DataFrame:
    """``(column_name, value, category_index)`` with 0-based code-point ranks.

    The values are sorted over many tasks and stored; a value's rank is its
    place in its task plus its column's values in the tasks before.
    """
    spark = df.sparkSession
    order = ("column_name", "value")
    path = new_work_dir(spark, "vocabulary")
    (category_values(df, categorical).select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
     .select(*order, F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("place"))
     .write.parquet(path))
    values = spark.read.parquet(path)
    before = Window.partitionBy("column_name").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (values.groupBy("column_name", "task").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("column_name", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (values.join(starts, ["column_name", "task"])
            .select("column_name", "value", (F.col("place") + F.col("shift")).cast("int").alias("category_index")))


@dataclass(frozen=True)
class Vocabulary:
    """The stored rows of ``vocabulary_frame`` and the width of each column's block.

    Only the widths are held by the driver.  Encoding joins the values with
    the table, which is broadcast unless a column has very many values.
    """

    columns: tuple[str, ...]
    widths: tuple[int, ...]
    table: DataFrame

    def starts(self, spec: FeatureSpec) -> dict[str, int]:
        """The first slot of each categorical column's block."""
        found, at = {}, len(spec.numeric)
        for c in spec.categorical:
            found[c] = at
            at += self.widths[self.columns.index(c)]
        return found


def fit_vocabulary(df: DataFrame, categorical) -> Vocabulary:
    """The vocabulary of ``df``, whose text is already normalized."""
    spark, columns = df.sparkSession, tuple(categorical)
    if not columns:
        return Vocabulary((), (), spark.createDataFrame([], "column_name string, value string, category_index int"))
    path = new_work_dir(spark, "vocabulary")
    vocabulary_frame(df, columns).write.parquet(path)
    return stored_vocabulary(spark.read.parquet(path), columns)


def stored_vocabulary(table: DataFrame, columns) -> Vocabulary:
    """The vocabulary of a stored table; values may be missing from it, but keep their slots."""
    widths = {r["column_name"]: r["width"] for r in
              table.groupBy("column_name").agg((F.max("category_index") + 1).alias("width")).collect()}
    return Vocabulary(tuple(columns), tuple(widths.get(c, 0) for c in columns), table)


def numeric_input(i: int) -> str:
    return f"_num{i}"


def category_input(i: int) -> str:
    return f"_cat{i}"


def prepare_features(df: DataFrame, spec: FeatureSpec, vocab: Vocabulary, policy: str, keep=()) -> DataFrame:
    """``keep`` columns, numeric features as doubles and the index of each category.

    Generated names keep dotted or odd column names out of the ML stages, and
    normalizing here makes case and edge white space irrelevant at scoring time.
    A value outside the vocabulary, or null, fails under ``error``; under
    ``ignore`` it gets the index behind the last one, which has no slot.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, not {policy!r}")
    names = [category_input(i) for i in range(len(spec.categorical))]
    rows = df.select(*[quoted(c) for c in keep],
                     *[quoted(c).cast("double").alias(numeric_input(i)) for i, c in enumerate(spec.numeric)],
                     *[normalize_text(quoted(c)).alias(n) for n, c in zip(names, spec.categorical)])
    indices = []
    for name, c in zip(names, spec.categorical):
        known = vocab.table.filter(F.col("column_name") == c).select(F.col("value").alias(f"{name}_value"), F.col("category_index").alias(f"{name}_at"))
        width = vocab.widths[vocab.columns.index(c)]
        # Without the hint the records may be shuffled by value, and most of them often share one.
        rows = rows.join(F.broadcast(known) if width <= SMALL_WIDTH else known, F.col(name) == F.col(f"{name}_value"), "left")
        unknown = F.lit(width) if policy == "ignore" else F.raise_error(
            F.concat(F.lit(f"column {c!r} holds a value that the vocabulary does not know: "), F.coalesce(name, F.lit("null")))).cast("int")
        index = F.when(F.col(f"{name}_at").isNotNull(), F.col(f"{name}_at")).otherwise(unknown)
        indices.append(index.cast("double").alias(name, metadata=_index_metadata(width)))
    return rows.select(*[quoted(c) for c in keep], *[numeric_input(i) for i in range(len(spec.numeric))], *indices)


def _index_metadata(width: int) -> dict:
    """Tells the one-hot encoder how many indices a column has, without naming its values."""
    return {"ml_attr": {"type": "nominal", "num_vals": width + 1}}


def encoder_pipeline(spec: FeatureSpec, vocab: Vocabulary, policy: str,
                     features_col: str = "features") -> PipelineModel:
    """Fitted stages that turn ``prepare_features`` into a vector: one-hot blocks, then assembly."""
    n_cat = len(spec.categorical)
    indices, blocks = [category_input(i) for i in range(n_cat)], [f"_ohe{i}" for i in range(n_cat)]
    assembler = VectorAssembler(
        inputCols=[numeric_input(i) for i in range(len(spec.numeric))] + blocks,
        outputCol=features_col, handleInvalid="error" if policy == "error" else "keep")
    if n_cat == 0:
        return PipelineModel(stages=[assembler])
    # The encoder's sizes come from the columns' metadata, so no data is read.
    empty = vocab.table.sparkSession.createDataFrame([], T.StructType(
        [T.StructField(n, T.DoubleType(), True, _index_metadata(vocab.widths[vocab.columns.index(c)]))
         for n, c in zip(indices, spec.categorical)]))
    ohe = OneHotEncoder(inputCols=indices, outputCols=blocks, dropLast=True, handleInvalid="error")
    return PipelineModel(stages=[ohe.fit(empty), assembler])


def encode(df: DataFrame, spec: FeatureSpec, vocab: Vocabulary, policy: str = "error",
           keep=()) -> DataFrame:
    """Rows of ``df`` with the assembled ``features`` vector and the ``keep`` columns."""
    prepared = prepare_features(df, spec, vocab, policy, keep)
    out = encoder_pipeline(spec, vocab, policy).transform(prepared)
    return out.select(*[quoted(c) for c in keep], "features")


def slot_frame(spark, spec: FeatureSpec, vocab: DataFrame) -> DataFrame:
    """``(slot, column_name, category)`` from the rows of ``vocabulary_frame``.

    Only the number of values of each column passes through the driver.
    """
    sizes = {r["column_name"]: r["count"] for r in vocab.groupBy("column_name").count().collect()}
    starts, at = [], len(spec.numeric)
    for c in spec.categorical:
        starts.append((c, at))
        at += sizes.get(c, 0)
    numeric = spark.createDataFrame([(i, c, None) for i, c in enumerate(spec.numeric)],
                                    "slot int, column_name string, category string")
    blocks = spark.createDataFrame(starts, "column_name string, start int")
    return numeric.unionByName(vocab.join(blocks, "column_name").select(
        (F.col("start") + F.col("category_index")).alias("slot"), "column_name", F.col("value").alias("category")))


def one_hot_long(df: DataFrame, spec: FeatureSpec, slots: DataFrame, key: str) -> DataFrame:
    """``(key, column_name, slot)``: the hot slot of each record's categorical values.

    An equi-join of the unpivoted values with the slot layout, which Spark
    broadcasts if it is small.  Values outside the vocabulary (and nulls) get a
    null slot.
    """
    long = unpivot(df, [key], list(spec.categorical))
    long = long.withColumn("value", normalize_text(F.col("value")))
    cat = slots.filter(F.col("category").isNotNull()).select(
        "column_name", F.col("category").alias("value"), "slot")
    return (long.join(cat, ["column_name", "value"], "left")
            .select(quoted(key), "column_name", F.col("slot").cast("int").alias("slot")))


def assembled_long(df: DataFrame, spec: FeatureSpec, slots: DataFrame, key: str) -> DataFrame:
    """Non-zero entries ``(key, slot, value)`` of each record's feature vector."""
    num = unpivot(df.select(quoted(key), *[quoted(c).cast("double").alias(c) for c in spec.numeric]),
                  [key], list(spec.numeric))
    num_slots = slots.filter(F.col("category").isNull()).select("column_name", "slot")
    numeric = (num.filter((F.col("value") != 0) | F.col("value").isNull())
               .join(F.broadcast(num_slots), "column_name")
               .select(quoted(key), F.col("slot").cast("int").alias("slot"), "value"))
    hot = (one_hot_long(df, spec, slots, key).filter(F.col("slot").isNotNull())
           .select(quoted(key), "slot", F.lit(1.0).alias("value")))
    return numeric.unionByName(hot)


def unseen_values(requests: DataFrame, spec: FeatureSpec, vocab_df: DataFrame,
                  key: str = "request_id") -> DataFrame:
    """Normalized non-null category values absent from the vocabulary, with request counts."""
    long = unpivot(requests, [key], list(spec.categorical))
    long = long.select(quoted(key), "column_name", normalize_text(F.col("value")).alias("value"))
    known = vocab_df.select("column_name", "value")
    return (long.filter(F.col("value").isNotNull())
            .join(known, ["column_name", "value"], "left_anti")
            .groupBy("column_name", "value")
            .agg(F.countDistinct(quoted(key)).alias("requests")))


def label_frame(df: DataFrame, label: str) -> DataFrame:
    """``(label, label_index, records)``: class ids in ascending label order."""
    counts = (df.filter(quoted(label).isNotNull()).groupBy(quoted(label).alias("label"))
              .agg(F.count(F.lit(1)).alias("records")))
    w = Window.orderBy("label")
    return counts.select("label", (F.row_number().over(w) - 1).cast("int").alias("label_index"),
                         "records")
