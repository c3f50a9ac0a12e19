"""Typed tables from rows or columns, and the schema report of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from callsift.functions.text import quoted


def _coerce(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, T.DoubleType) and isinstance(value, int) and not isinstance(value, bool):
        return float(value)
    return value


def table_from_rows(spark: SparkSession, rows, schema: T.StructType) -> DataFrame:
    """A typed table from rows taken positionally under the declared columns.

    ``rows`` is either a list of sequences (small literal tables) or a
    DataFrame with one column per declared field, in order.  Values are cast
    to the declared types with ANSI casts, so a value that does not fit is an
    error, never a silent null.
    """
    if isinstance(rows, DataFrame):
        if len(rows.columns) != len(schema.fields):
            raise ValueError(f"rows have {len(rows.columns)} columns, the header {len(schema.fields)}")
        return rows.select(*[quoted(src).cast(f.dataType).alias(f.name)
                             for src, f in zip(rows.columns, schema.fields)])
    fixed = []
    for r in rows:
        if len(r) != len(schema.fields):
            raise ValueError(f"row {r!r} does not have {len(schema.fields)} values")
        fixed.append(tuple(_coerce(v, f.dataType) for v, f in zip(r, schema.fields)))
    return spark.createDataFrame(fixed, schema, verifySchema=True)


def table_from_columns(df: DataFrame, schema: T.StructType, keep=()) -> DataFrame:
    """Columns of ``df`` matched by name to ``schema`` and cast to its types.

    ``df`` may also be a mapping of column name to a list of values, as when a
    record to score is written column by column.  A missing column is an
    error; extra columns are ignored.  ``keep`` columns lead the output as is.
    """
    if isinstance(df, dict):
        from pyspark.sql import SparkSession as _S
        spark = _S.getActiveSession()
        names = list(df)
        lengths = {len(v) for v in df.values()}
        if len(lengths) != 1:
            raise ValueError("all columns must hold the same number of values")
        rows = list(zip(*[df[n] for n in names]))
        loose = T.StructType([T.StructField(n, _loose_type(df[n])) for n in names])
        df = spark.createDataFrame(rows, loose)
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[quoted(c) for c in keep],
                     *[quoted(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _loose_type(values) -> T.DataType:
    kinds = {type(v) for v in values if v is not None}
    if kinds <= {int}:
        return T.LongType()
    if kinds <= {int, float}:
        return T.DoubleType()
    return T.StringType()


def schema_report(df: DataFrame) -> DataFrame:
    """``(column_position, column_name, data_type)``; reads the schema only."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "column_position int, column_name string, data_type string")
