"""Jobs that load, clean, validate and describe the raw call tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.functions.text import quoted
from callsift.operators import ingest
from callsift.plans.common import clean_narrow, contacts, spec_from_roles
from callsift.session import new_work_dir
from callsift.sources import rows as row_sources
from callsift.streaming.incremental import run_incremental_ingest
from callsift.sources.csv_drops import parse_csv_lines, write_parsed
from callsift.sources.tables import read_table
from callsift.spec import FEATURE_TYPES, FEATURES, LABEL, NUMERIC, REFERENCE_HEADER


def ingest_contact_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of each call record, normalized, with invalid ones left out.

    The clean table and the quarantine are written together, keyed by
    ``row_id``, to a fresh folder below the shared checkpoint folder; the
    result is the stored clean table.
    """
    return ingest.write_ingested(contacts(spark, base_dir), new_work_dir(spark, "ingest")).clean


def contact_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call records whose current version fails validation, with the first reason."""
    checked = ingest.validated_versions(contacts(spark, base_dir)).select("row_id", "loaded_at", "reason")
    return ingest.current_versions(checked).filter(F.col("reason").isNotNull())


def incremental_ingest_contacts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The clean table built window by window over ``loaded_at``, with commits.

    A later call with the same ``root`` goes on after the last commit.
    """
    root = root or new_work_dir(spark, "incremental-ingest")
    return run_incremental_ingest(spark, contacts(spark, base_dir), root).clean


def normalize_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored category text with its normalized value and row count."""
    return ingest.normalization_map(contacts(spark, base_dir))


def contact_version_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records delivered more than once: stored rows, distinct versions, latest load."""
    return ingest.version_report(contacts(spark, base_dir))


def feature_null_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per feature and label over the current record versions."""
    current = ingest.current_versions(contacts(spark, base_dir))
    return ingest.null_report(current, FEATURES + (LABEL,))


def dedupe_scoring_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per scoring request; redeliveries repeat every field."""
    return read_table(spark, base_dir, "scoring_requests").dropDuplicates(["request_id"])


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed call records parsed from the raw CSV drops; rejected lines are stored aside."""
    return write_parsed(read_table(spark, base_dir, "raw_csv_lines"), new_work_dir(spark, "csv")).rows


def csv_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-blank CSV data lines that fail parsing, with a reason and the raw text."""
    return parse_csv_lines(read_table(spark, base_dir, "raw_csv_lines")).rejected


REFERENCE_ROW_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(n, t) for n, t in FEATURE_TYPES]
    + [T.StructField(LABEL, T.StringType())])


def table_from_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The call records taken as positional rows under the header list, typed."""
    raw = contacts(spark, base_dir)
    positional = raw.select(*[quoted(c).alias(f"_{i + 1}")
                              for i, c in enumerate(("row_id",) + REFERENCE_HEADER)])
    return row_sources.table_from_rows(spark, positional, REFERENCE_ROW_SCHEMA)


def table_from_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring requests matched by column name and cast to the training schema."""
    requests = read_table(spark, base_dir, "scoring_requests")
    features = T.StructType([T.StructField(n, t) for n, t in FEATURE_TYPES])
    return row_sources.table_from_columns(requests, features, keep=("request_id",))


def schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, name and type of each call-record column; no data is read."""
    return row_sources.schema_report(spark.read.parquet(f"{base_dir.rstrip('/')}/contact_history.parquet"))


def drop_label(df: DataFrame, label: str) -> DataFrame:
    """Every column but ``label``; a table without it is an error."""
    if label not in df.columns:
        raise ValueError(f"no label column {label!r}")
    return df.drop(label)


def select_label(df: DataFrame, key: str, label: str) -> DataFrame:
    if label not in df.columns:
        raise ValueError(f"no label column {label!r}")
    return df.select(quoted(key), quoted(label))


def drop_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every call-record column except the label, order kept."""
    return drop_label(contacts(spark, base_dir), LABEL)


def select_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record key and the label column."""
    return select_label(contacts(spark, base_dir), "row_id", LABEL)


def column_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of the call records with their role and encoding order."""
    roles = read_table(spark, base_dir, "feature_roles")
    _, feats = spec_from_roles(roles, contacts(spark, base_dir).columns)
    numeric = [f for f in feats if f[1] == "numeric"]
    categorical = [f for f in feats if f[1] == "categorical"]
    rows = [(c, r, o, i) for i, (c, r, o) in enumerate(numeric + categorical)]
    return spark.createDataFrame(rows, "column_name string, role string, ordinal int, group_position int")


def numeric_passthrough(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean records' numeric features as doubles, unscaled."""
    cleaned = clean_narrow(spark, base_dir, NUMERIC)
    return cleaned.select("row_id", *[F.col(c).cast("double").alias(c) for c in NUMERIC])
