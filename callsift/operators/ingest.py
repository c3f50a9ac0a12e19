"""Clean-up of raw call records: current versions, normalization, validation.

A call record (``row_id``) may be delivered several times: exact repeats, and
corrected versions with a later ``loaded_at``.  The current version is the one
with the latest ``loaded_at``.  It is picked with a max-of-struct aggregation
rather than a window, so a record with very many deliveries is combined
map-side and never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.text import normalize_text, quoted
from callsift.spec import CATEGORICAL, FEATURES, KEY, LABEL

MIN_AGE = 17
MAX_AGE = 100


def current_versions(raw: DataFrame, key: str = KEY, version: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest ``version`` value.

    Rows equal in key and version are identical copies, so which copy wins a
    tie does not matter.  Column order is kept.
    """
    others = [c for c in raw.columns if c not in (key, version)]
    latest = F.max(F.struct(quoted(version).alias(version), *[quoted(c) for c in others]))
    return (raw.groupBy(quoted(key)).agg(latest.alias("_v"))
            .select(quoted(key), "_v.*")
            .select(*[quoted(c) for c in raw.columns]))


def normalize_columns(df: DataFrame, columns) -> DataFrame:
    """Normalize the text of the given columns in place, keeping column order."""
    cols = set(columns)
    return df.select(*[normalize_text(quoted(c)).alias(c) if c in cols else quoted(c)
                       for c in df.columns])


def quarantine_reason(features=FEATURES, label: str = LABEL) -> Column:
    """The first failing validation rule of a normalized record, or null.

    Rules, in order: any feature null; age outside 17..100; negative duration;
    a label that is neither 'yes' nor 'no' (a null label is a pending outcome
    and passes).
    """
    any_null = F.lit(False)
    for c in features:
        any_null = any_null | quoted(c).isNull()
    y = quoted(label)
    return (F.when(any_null, "null_feature")
            .when((F.col("age") < MIN_AGE) | (F.col("age") > MAX_AGE), "age_out_of_range")
            .when(F.col("duration") < 0, "negative_duration")
            .when(y.isNotNull() & ~y.isin("yes", "no"), "bad_label"))


def validated_versions(raw: DataFrame) -> DataFrame:
    """Every stored version, normalized, with its ``reason`` (null when valid).

    Validation looks at one version only, so it runs before the current
    version is picked: the text functions and checks are evaluated once per
    row in the map stage, and the aggregation only has to carry the columns
    a job actually needs.
    """
    return normalize_columns(raw, CATEGORICAL + (LABEL,)).withColumn("reason", quarantine_reason())


def validated_current(raw: DataFrame) -> DataFrame:
    """Current versions, normalized, with a ``reason`` column (null when valid)."""
    return current_versions(validated_versions(raw))


def clean_columns(raw: DataFrame, columns) -> DataFrame:
    """``(row_id, columns...)`` of the clean call records.

    The same records as ``clean_contacts``, but only the key, the version
    time, the reason and ``columns`` pass through the shuffle of the
    current-version aggregation, instead of every column of the table.
    """
    cols = [c for c in columns if c != KEY]
    narrow = validated_versions(raw).select(KEY, "loaded_at", "reason", *[quoted(c) for c in cols])
    return (current_versions(narrow).filter(F.col("reason").isNull())
            .select(KEY, *[quoted(c) for c in cols]))


@dataclass(frozen=True)
class Ingested:
    """The clean table and the quarantine of one ingest run."""

    clean: DataFrame
    quarantine: DataFrame


def split_validated(validated: DataFrame, columns) -> Ingested:
    clean = validated.filter(F.col("reason").isNull()).select(*[quoted(c) for c in columns])
    quarantine = (validated.filter(F.col("reason").isNotNull())
                  .select(KEY, "loaded_at", "reason"))
    return Ingested(clean, quarantine)


def ingest_contacts(raw: DataFrame) -> Ingested:
    """Clean call records (valid current versions) and their quarantine."""
    return split_validated(validated_current(raw), raw.columns)


def write_ingested(raw: DataFrame, out_dir: str) -> Ingested:
    """Run the ingest once and store it: clean and quarantined current versions.

    Both live in one table keyed by ``row_id`` with a ``quarantined`` folder
    column, so the versions are computed and written in a single pass; the
    clean table and the quarantine are then filtered reads of the two folders.
    """
    from callsift.sources.tables import write_keyed_table
    validated = validated_current(raw).withColumn("quarantined", F.col("reason").isNotNull())
    stored = write_keyed_table(validated, out_dir, KEY, partition_by=("quarantined",))
    clean = stored.filter(~F.col("quarantined")).select(*[quoted(c) for c in raw.columns])
    quarantine = stored.filter(F.col("quarantined")).select(KEY, "loaded_at", "reason")
    return Ingested(clean, quarantine)


def clean_contacts(raw: DataFrame) -> DataFrame:
    return ingest_contacts(raw).clean


def labelled_contacts(raw: DataFrame) -> DataFrame:
    """Clean call records whose outcome is known."""
    return clean_contacts(raw).filter(F.col(LABEL).isNotNull())


def version_report(raw: DataFrame, key: str = KEY, version: str = "loaded_at") -> DataFrame:
    """Keys stored in more than one row: rows, distinct versions, latest version.

    Exact repeats raise ``row_count``; corrected versions raise ``versions``.
    """
    return (raw.groupBy(key)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct(version).alias("versions"),
                 F.max(version).alias("last_loaded_at"))
            .filter(F.col("row_count") > 1))


def unpivot(df: DataFrame, ids, columns, name_col: str = "column_name",
            value_col: str = "value") -> DataFrame:
    """Long form ``(ids..., column_name, value)``, one row per input row and column.

    The columns must share one type; nulls are kept.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    stacked = F.expr(f"stack({len(columns)}, {pairs}) AS (`{name_col}`, `{value_col}`)")
    return df.select(*[quoted(i) for i in ids], stacked)


def null_report(df: DataFrame, columns) -> DataFrame:
    """Per column: rows, nulls and their share, in one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_records")]
    aggs += [F.sum(F.when(quoted(c).isNull(), 1).otherwise(0)).alias(f"_n{i}")
             for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', CAST(_n{i} AS BIGINT)" for i, c in enumerate(columns))
    return (wide.select(F.col("_records").cast("bigint").alias("records"),
                        F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, nulls)"))
            .select("column_name", "records", "nulls",
                    F.when(F.col("records") > 0, F.col("nulls") / F.col("records"))
                    .otherwise(F.lit(0.0)).alias("null_share")))


def normalization_map(raw: DataFrame, columns=CATEGORICAL) -> DataFrame:
    """Each stored category text with its normalized value and row count."""
    long = unpivot(raw, [], columns, value_col="raw_value")
    return (long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))
            .select("column_name", "raw_value",
                    normalize_text(F.col("raw_value")).alias("value"), "row_count"))
