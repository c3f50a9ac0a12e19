"""Parse semicolon-separated CSV drops held as one row per physical line.

Input rows are ``(file_name, line_no, line)``.  Line 1 of each file is a
header of double-quoted names; data fields are matched to columns by header
name, so files may order their columns differently.  Every step is a column
expression; the only shuffle is the equi-join of data lines with their
file's header, keyed by ``file_name`` (a file holds a bounded number of lines).

A data line yields a typed row only if it splits into exactly as many fields
as the schema has columns and every numeric field is null ('NA' or empty) or
a valid number of its type; other non-blank lines are rejected with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.spec import FEATURE_TYPES, LABEL

CSV_COLUMNS: tuple[tuple[str, T.DataType], ...] = FEATURE_TYPES + ((LABEL, T.StringType()),)

SEPARATOR = ";"
BOM = "\ufeff"
# A pattern ends with \z, as $ would also match before a line end within the text.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
NULL_TOKENS = ("NA", "")


def _unquote(c: Column) -> Column:
    """Remove one pair of enclosing double quotes."""
    return F.regexp_replace(c, r'(?s)^"(.*)"\z', "$1")


def _fields(text: Column) -> Column:
    return F.split(text, SEPARATOR, -1)


@dataclass(frozen=True)
class ParsedDrops:
    """Parsed lines of both kinds in one table, told apart by ``rejected``."""

    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        """``(file_name, line_no, columns...)`` of the valid lines."""
        return self.lines.filter(~F.col("rejected")).drop("rejected", "reason", "line")

    @property
    def rejected(self) -> DataFrame:
        return self.lines.filter("rejected").select("file_name", "line_no", "reason", "line")


def write_parsed(lines: DataFrame, path: str) -> ParsedDrops:
    """Parse the lines once, and store valid and rejected ones in a folder each."""
    parsed = parse_csv_lines(lines).lines
    parsed.write.mode("overwrite").partitionBy("rejected").parquet(path)
    return ParsedDrops(lines.sparkSession.read.schema(parsed.schema).parquet(path))


def parse_csv_lines(lines: DataFrame, columns=CSV_COLUMNS) -> ParsedDrops:
    """Typed rows ``(file_name, line_no, columns...)`` and rejected lines.

    Rejected lines are ``(file_name, line_no, reason, line)`` with reason
    'field_count', 'bad_number' or 'bad_header' (the file's header lacks a
    column) and the line exactly as stored.  Header and blank lines appear in
    neither output.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^" + BOM, "")).otherwise(text)
    prepared = lines.select("file_name", "line_no", "line", text.alias("text"))

    n_cols = len(columns)
    # Per file: the 1-based position of each target column in its header.
    header = F.transform(_fields(F.col("text")), _unquote)
    headers = (prepared.filter(F.col("line_no") == 1).select("file_name", header.alias("header"))
               .select("file_name", *[F.array_position("header", name).cast("int").alias(f"_p{i}")
                                      for i, (name, _) in enumerate(columns)]))
    data = prepared.filter((F.col("line_no") > 1) & (F.col("text") != ""))
    fields = _fields(F.col("text"))
    joined = (data.join(headers, "file_name", "left")
              .select("file_name", "line_no", "line", F.size(fields).alias("_n"),
                      F.transform(fields, _unquote).alias("_f"),
                      *[f"_p{i}" for i in range(n_cols)]))

    # Stage 1: the unquoted text of each target field; 'NA' and empty are null.
    located = []
    for i in range(n_cols):
        raw = F.try_element_at(F.col("_f"), F.when(F.col(f"_p{i}") > 0, F.col(f"_p{i}")))
        located.append(F.nullif(F.nullif(raw, F.lit(NULL_TOKENS[0])), F.lit(NULL_TOKENS[1]))
                       .alias(f"_v{i}"))
    known = F.lit(True)
    for i in range(n_cols):
        known = known & (F.coalesce(F.col(f"_p{i}"), F.lit(0)) > 0)
    fielded = joined.select("file_name", "line_no", "line", "_n", known.alias("_known"), *located)

    # Stage 2: type checks on the located text.
    bad_number = F.lit(False)
    for i, (_, dtype) in enumerate(columns):
        value = F.col(f"_v{i}")
        if isinstance(dtype, T.LongType):
            ok = value.isNull() | (value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull())
        elif isinstance(dtype, T.DoubleType):
            ok = value.isNull() | (value.rlike(DECIMAL_PATTERN) & value.try_cast("double").isNotNull())
        else:
            continue
        bad_number = bad_number | ~ok
    reason = (F.when(F.col("_n") != n_cols, F.lit("field_count")).when(bad_number, F.lit("bad_number"))
              .when(~F.col("_known"), F.lit("bad_header")))
    # The checks are wrapped in a one-row generator: filters on ``reason``
    # then stay above it instead of being pushed down and re-evaluating the
    # field extraction once per reference.
    checked = F.inline(F.array(F.struct(reason.alias("reason"),
                                        *[F.col(f"_v{i}") for i in range(n_cols)])))
    staged = fielded.select("file_name", "line_no", "line", checked)

    rejected = F.col("reason").isNotNull()
    typed = [F.when(~rejected, F.col(f"_v{i}").try_cast(dtype)).alias(name) for i, (name, dtype) in enumerate(columns)]
    return ParsedDrops(staged.select("file_name", "line_no", *typed, "reason", F.when(rejected, F.col("line")).alias("line"),
                                     rejected.alias("rejected")))
