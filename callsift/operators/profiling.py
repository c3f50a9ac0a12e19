"""Profiles of the training records: counts, constants, quantiles, cardinalities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.functions.text import quoted
from callsift.operators.encoding import category_values
from callsift.operators.ingest import unpivot


def category_counts(df: DataFrame, categorical) -> DataFrame:
    """``(column_name, value, records, share)`` over the rows of ``df``.

    ``share`` divides by the column's total, which equals the row count since
    the records hold no null category; the window runs over distinct values only.
    """
    from pyspark.sql import Window
    total = F.sum("records").over(Window.partitionBy("column_name"))
    return (category_values(df, categorical)
            .select("column_name", "value", F.col("records").cast("bigint").alias("records"),
                    (F.col("records") / total).alias("share")))


def plain_text(c: Column, data_type: T.DataType) -> Column:
    """A value as plain decimal text: '999', '1.1', never an exponent."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        as_text = c.cast("string")
        exact = F.regexp_replace(F.regexp_replace(
            c.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", "")
        return F.when(F.lower(as_text).contains("e"), exact).otherwise(
            F.regexp_replace(as_text, r"\.0$", ""))
    return c.cast("string")


def constant_features(df: DataFrame, features) -> DataFrame:
    """Features with exactly one distinct value over ``df``, with that value as text.

    One pass: a column is constant when its min equals its max and it holds no
    null.  No distinct aggregation is needed.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(features):
        aggs += [F.min(quoted(c)).alias(f"_lo{i}"), F.max(quoted(c)).alias(f"_hi{i}"),
                 F.count(quoted(c)).alias(f"_nn{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     plain_text(F.col(f"_lo{i}"), types[c]).alias("value"),
                     ((F.col(f"_lo{i}") == F.col(f"_hi{i}")) & (F.col(f"_nn{i}") == F.col("_n"))
                      & (F.col("_n") > 0)).alias("constant"))
            for i, c in enumerate(features)]
    return (wide.select(F.explode(F.array(*rows)).alias("r"))
            .filter("r.constant").select("r.column_name", "r.value"))


def numeric_quantiles(df: DataFrame, numeric, bins: int = 32, accuracy: int = 10_000) -> DataFrame:
    """``(column_name, probability, value)`` at p = k/bins, k = 1..bins-1.

    ``percentile_approx`` keeps a mergeable sketch per partition, with rank
    error at most ``n / accuracy``.
    """
    probs = [k / bins for k in range(1, bins)]
    aggs = [F.percentile_approx(quoted(c).cast("double"), probs, accuracy).alias(f"_q{i}")
            for i, c in enumerate(numeric)]
    wide = df.agg(*aggs)
    per_col = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_q{i}").alias("qs"))
                        for i, c in enumerate(numeric)])
    p_arr = F.array(*[F.lit(p) for p in probs])
    return (wide.select(F.explode(per_col).alias("c"))
            .select("c.column_name", F.arrays_zip(p_arr.alias("probability"), F.col("c.qs").alias("value"))
                    .alias("z"))
            .select("column_name", F.explode("z").alias("e"))
            .select("column_name", F.col("e.probability").alias("probability"),
                    F.col("e.value").alias("value")))


def category_cardinality(df: DataFrame, categorical, rsd: float = 0.01) -> DataFrame:
    """``(column_name, distinct_values)``: HyperLogLog++ estimates, one pass.

    The columns are unpivoted and the sketch is kept per ``column_name``
    group, so each aggregation buffer holds one sketch; ten sketches of this
    precision side by side in one buffer row are far slower to update.
    """
    long = unpivot(df, [], list(categorical))
    return (long.groupBy("column_name")
            .agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("distinct_values")))
