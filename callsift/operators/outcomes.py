"""Late outcome reports: normalization, latest report per record, merge, conflicts.

The latest reports of a record are summarised by one aggregation over
``row_id``: ``max(struct(reported_at, is_yes))`` and ``max(struct(reported_at,
is_no))`` give the latest time together with whether any report at that time
says yes (resp. no).  The aggregation combines map-side, so a record with very
many reports is never gathered in one task, and it is order-insensitive, so
arrival order and repeated reports do not matter.  The same summary is what the
streaming merge keeps as state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.text import normalize_text, quoted

OUTCOMES = ("yes", "no")


def valid_updates(updates: DataFrame) -> DataFrame:
    """Updates with a normalized ``y`` of 'yes' or 'no'; others are ignored."""
    return (updates.withColumn("y", normalize_text(F.col("y")))
            .filter(F.col("y").isin(*OUTCOMES)))


def latest_report_summary(updates: DataFrame, key: str = "row_id") -> DataFrame:
    """``(key, reported_at, any_yes, any_no)`` at each record's latest report time."""
    yes = F.max(F.struct(F.col("reported_at").alias("t"), (F.col("y") == "yes").alias("v")))
    no = F.max(F.struct(F.col("reported_at").alias("t"), (F.col("y") == "no").alias("v")))
    return (updates.groupBy(key).agg(yes.alias("_yes"), no.alias("_no"))
            .select(key, F.col("_yes.t").alias("reported_at"),
                    F.col("_yes.v").alias("any_yes"), F.col("_no.v").alias("any_no")))


def settled_outcomes(updates: DataFrame, key: str) -> DataFrame:
    """``(key, y)`` of each record whose latest reports agree."""
    summary = latest_report_summary(valid_updates(updates), key).filter("any_yes != any_no")
    return summary.select(key, F.when(F.col("any_yes"), "yes").otherwise("no").alias("y"))


def resolve_outcomes(clean: DataFrame, summary: DataFrame) -> DataFrame:
    """``(row_id, y, from_update, reported_at)`` and the other columns of every clean record."""
    return settle(clean.join(summary, "row_id", "left"))


def settle(reported: DataFrame) -> DataFrame:
    """Outcomes of records that carry the summary of their latest reports, null where there is none.

    A record takes the outcome of its latest reports when they agree; when they
    disagree, or there is none, it keeps its stored ``y``.
    """
    settled = F.coalesce(F.col("any_yes") != F.col("any_no"), F.lit(False))
    new_y = F.when(F.col("any_yes"), F.lit("yes")).otherwise(F.lit("no"))
    used = ("row_id", "y", "reported_at", "any_yes", "any_no")
    return reported.select(
        "row_id", F.when(settled, new_y).otherwise(F.col("y")).alias("y"), settled.alias("from_update"),
        F.when(settled, F.col("reported_at")).alias("reported_at"), *[quoted(c) for c in reported.columns if c not in used])


def merge_outcomes(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the newest agreeing report of each clean record into its outcome."""
    return resolve_outcomes(clean, latest_report_summary(valid_updates(updates)))


def conflicting_reports(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """``(row_id, reported_at, updates)`` where the latest reports disagree.

    First counted per (record, time), combining map-side, then reduced to the
    latest time per record; only what is left meets the clean records.
    """
    per_time = (valid_updates(updates).groupBy("row_id", "reported_at")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.max(F.col("y") == "yes").alias("any_yes"),
                     F.max(F.col("y") == "no").alias("any_no")))
    latest = (per_time.groupBy("row_id")
              .agg(F.max(F.struct("reported_at", "n", "any_yes", "any_no")).alias("_l"))
              .select("row_id", "_l.*"))
    return (latest.filter(F.col("any_yes") & F.col("any_no"))
            .join(clean.select("row_id"), "row_id", "left_semi")
            .select("row_id", "reported_at", F.col("n").cast("bigint").alias("updates")))


def orphan_updates(updates: DataFrame, raw_contacts: DataFrame) -> DataFrame:
    """Updates whose ``row_id`` appears in no stored call record."""
    known = raw_contacts.select("row_id").distinct()
    return (updates.join(known, "row_id", "left_anti")
            .select("update_id", "row_id", "received_at"))
