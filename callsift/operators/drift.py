"""How far the distributions of features have moved between two tables.

Both measures start from the counts of distinct values, which are exact and
combine before the shuffle.  Shares are compared as whole numbers, cross-multiplied
by the other side's total, so the result doesn't depend on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.functions.text import quoted
from callsift.operators.ordered import running_totals, sorted_rows

SIDES = ("train_values", "request_values")


def _long(df: DataFrame, columns, side: str) -> DataFrame:
    """``(column_name, text, whole, fraction)`` of every non-null value, counted on one side.

    A value keeps its own type, as large integers have no exact double.
    """
    kinds = {"text": T.StringType(), "whole": T.LongType(), "fraction": T.DoubleType()}
    def entry(name: str) -> Column:
        own = df.schema[name].dataType
        slot = "text" if isinstance(own, T.StringType) else "whole" if isinstance(own, T.IntegralType) else "fraction"
        return F.struct(F.lit(name).alias("column_name"), quoted(name).isNotNull().alias("filled"),
                        *[(quoted(name) if k == slot else F.lit(None)).cast(t).alias(k) for k, t in kinds.items()])
    counts = [F.lit(int(s == side)).cast("bigint").alias(s) for s in SIDES]
    return df.select(F.inline(F.array(*[entry(c) for c in columns])), *counts).filter("filled").drop("filled")


def feature_drift(train: DataFrame, requests: DataFrame, numeric, categorical) -> DataFrame:
    """``(column_name, train_values, request_values, drift)`` of each feature.

    For categories, drift is half the sum of the differences of all shares.
    For numbers, it is the greatest difference between the shares of values up
    to any number; NaN is the greatest number.  Nulls don't count, and without
    values on both sides drift is null.
    """
    features = [*numeric, *categorical]
    value = ("column_name", "text", "whole", "fraction")
    both = _long(train, features, SIDES[0]).unionByName(_long(requests, features, SIDES[1]))
    counts = sorted_rows(both.groupBy(*value).agg(*[F.sum(s).alias(s) for s in SIDES]), value, "value-counts")
    totals = counts.groupBy("column_name").agg(*[F.sum(s).alias(f"all_{s}") for s in SIDES])

    def apart(rows: DataFrame, combine) -> DataFrame:
        a, b, all_a, all_b = (F.col(c).cast("decimal(19,0)") for c in (*SIDES, *[f"all_{s}" for s in SIDES]))
        return rows.join(totals, "column_name").groupBy("column_name").agg(combine(F.abs(a * all_b - b * all_a)).alias("apart"))

    is_text = F.col("column_name").isin(*categorical)
    moved = (apart(counts.filter(is_text), F.sum).withColumn("apart", F.col("apart").cast("double") / 2)
             .unionByName(apart(running_totals(counts.filter(~is_text), ("column_name",), SIDES), F.max)
                          .withColumn("apart", F.col("apart").cast("double"))))
    names = train.sparkSession.createDataFrame([(c,) for c in features], "column_name string")
    a, b = (F.coalesce(f"all_{s}", F.lit(0)) for s in SIDES)
    return names.join(totals, "column_name", "left").join(moved, "column_name", "left").select(
        "column_name", a.alias(SIDES[0]), b.alias(SIDES[1]),
        F.when((a > 0) & (b > 0), F.col("apart") / a.cast("double") / b.cast("double")).alias("drift"))
