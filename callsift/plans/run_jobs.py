"""Jobs that evaluate the stored predictions of past scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.operators import metrics
from callsift.operators.stored_runs import evaluation_pairs as pair_rows
from callsift.operators.stored_runs import compare_runs, latest_outputs, weak_segments
from callsift.plans.common import clean_narrow
from callsift.sources.tables import read_table
from callsift.spec import CATEGORICAL

RUN = ("run_id",)


def _outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_outputs")


def _truth(spark: SparkSession, base_dir: str, extra=()) -> DataFrame:
    """``(row_id, y, extra...)`` of the clean records; only these columns are shuffled."""
    return clean_narrow(spark, base_dir, ("y",) + tuple(extra))


def _counts(spark: SparkSession, base_dir: str, extra=()) -> DataFrame:
    pairs = pair_rows(_outputs(spark, base_dir), _truth(spark, base_dir, extra), extra)
    return metrics.pair_counts(pairs, RUN + tuple(extra))


def latest_model_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's latest stored prediction for each record."""
    return latest_outputs(_outputs(spark, base_dir))


def evaluation_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's latest prediction paired with the record's true outcome."""
    return pair_rows(_outputs(spark, base_dir), _truth(spark, base_dir))


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs, correct pairs and accuracy per run."""
    return metrics.accuracy(_counts(spark, base_dir), RUN)


def class_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1, support and predicted count per run and class."""
    return metrics.class_report(_counts(spark, base_dir), RUN)


def report_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Macro and support-weighted averages of each run's class report."""
    return metrics.report_averages(metrics.class_report(_counts(spark, base_dir), RUN), RUN)


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Square confusion matrix of each run, zeros included."""
    return metrics.confusion_matrix(_counts(spark, base_dir), RUN)


def confusion_matrix_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's confusion matrix with one column per predicted class."""
    return metrics.confusion_wide(metrics.confusion_matrix(_counts(spark, base_dir), RUN), RUN)


def accuracy_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy per run and campaign.

    Grouping happens after a map-side partial count, so the very large
    outbound campaign is reduced per task before the shuffle.
    """
    counts = _counts(spark, base_dir, extra=("campaign_code",))
    return metrics.accuracy(counts, RUN + ("campaign_code",))


def label_distribution_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class balance of the labelled records of each campaign."""
    records = _truth(spark, base_dir, ("campaign_code",)).filter(F.col("y").isNotNull())
    counts = (records.groupBy("campaign_code", F.col("y").alias("label"))
              .agg(F.count(F.lit(1)).alias("records")))
    total = F.sum("records").over(Window.partitionBy("campaign_code"))
    return counts.select("campaign_code", "label", "records",
                         (F.col("records") / total).alias("share"))


def client_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean calls, known outcomes and share of 'yes' per client.

    A few clients have very many calls; the counts are combined map-side per
    task before the shuffle by ``client_ref``, so a heavy client adds one row
    per task to the shuffle, not all its calls.
    """
    records = _truth(spark, base_dir, ("client_ref",))
    agg = records.groupBy("client_ref").agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"),
        F.count("y").cast("bigint").alias("known"),
        F.sum(F.when(F.col("y") == "yes", 1).otherwise(0)).cast("bigint").alias("yes"))
    return agg.withColumn("yes_share", metrics.ratio(F.col("yes"), F.col("known")))


def compare_model_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each two stored runs on the records that both predicted: where they agree, and which is right."""
    return compare_runs(evaluation_pairs(spark, base_dir))


def find_weak_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of calls, by one or two categories, in which a stored run errs more often than elsewhere."""
    return weak_segments(pair_rows(_outputs(spark, base_dir), _truth(spark, base_dir, CATEGORICAL), CATEGORICAL), CATEGORICAL)
