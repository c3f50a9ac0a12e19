"""Jobs that fold late outcome reports into the clean call records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators import outcomes
from callsift.operators.metrics import ratio
from callsift.operators.outcome_history import outcome_history
from callsift.operators.stored_runs import latest_outputs
from callsift.plans.common import clean, clean_narrow, contacts
from callsift.session import new_work_dir
from callsift.sources.tables import read_table, write_keyed_table


def _updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "outcome_updates")


def merge_outcome_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean record's outcome after its newest agreeing report.

    The clean call records are written with their new outcomes, keyed by
    ``row_id``, to a fresh folder below the shared checkpoint folder, with the
    ignored orphan updates and the records whose latest reports conflict
    stored beside them.
    """
    out = new_work_dir(spark, "outcome-merge")
    updates = _updates(spark, base_dir)
    outcomes.orphan_updates(updates, contacts(spark, base_dir)) \
        .write.mode("overwrite").parquet(f"{out}/orphans")
    merged = write_keyed_table(outcomes.merge_outcomes(clean(spark, base_dir), updates), f"{out}/contacts", "row_id")
    write_keyed_table(outcomes.conflicting_reports(merged, updates), f"{out}/conflicts", "row_id")
    return merged.select("row_id", "y", "from_update", "reported_at")


def outcome_update_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose reports at the latest time disagree."""
    return outcomes.conflicting_reports(clean_narrow(spark, base_dir, ()), _updates(spark, base_dir))


def orphan_outcome_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Updates naming a record that was never stored."""
    return outcomes.orphan_updates(_updates(spark, base_dir), contacts(spark, base_dir))


def accuracy_after_outcome_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of each stored run against outcomes corrected by late reports.

    ``changed`` counts pairs whose merged outcome differs from the stored one
    (a stored null counts as different).
    """
    cleaned = clean_narrow(spark, base_dir, ("y",)).withColumn("_stored", F.col("y"))
    truth = outcomes.merge_outcomes(cleaned, _updates(spark, base_dir)).filter(F.col("y").isNotNull())
    preds = latest_outputs(read_table(spark, base_dir, "model_outputs")) \
        .filter(F.col("y_pred").isNotNull())
    pairs = preds.join(truth, "row_id")
    agg = pairs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum((F.col("y_pred") == F.col("y")).cast("int")).cast("bigint").alias("correct"),
        F.sum(F.when(F.col("_stored").isNull() | (F.col("_stored") != F.col("y")), 1).otherwise(0))
        .cast("bigint").alias("changed"))
    return agg.select("run_id", "pairs", "correct",
                      ratio(F.col("correct"), F.col("pairs")).alias("accuracy"), "changed")


def contact_outcome_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each period in which a clean record had one and the same outcome, by what had arrived at the time."""
    return outcome_history(contacts(spark, base_dir), _updates(spark, base_dir))
