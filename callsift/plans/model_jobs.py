"""Jobs that split, fit, score and evaluate the classification tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.functions.text import quoted
from callsift.operators import metrics
from callsift.operators.encoding import slot_frame, unseen_values
from callsift.operators.model import (
    MAX_DEPTH, PREDICTION, Classifier, fit_classifier, load_classifier, save_classifier, score_requests,
)
from callsift.operators.outcomes import settled_outcomes
from callsift.operators.tree_rules import read_nodes, slot_importances
from callsift.plans.common import Workflow, clean_narrow, contacts, split_records, workflow
from callsift.session import new_work_dir
from callsift.sources.rows import table_from_columns
from callsift.sources.tables import partitions_for, read_table, write_keyed_table
from callsift.spec import FEATURE_TYPES, FeatureSpec

DISCRETE_SPEC = FeatureSpec(numeric=(), categorical=("contact", "poutcome", "month"))
CONTINUOUS_SPEC = FeatureSpec(categorical=())


def _test_predictions(wf: Workflow, policy: str = "error") -> DataFrame:
    return wf.model.predict(wf.test, policy=policy, keep=("row_id", "y"))


def _holdout_report(wf: Workflow, policy: str = "error") -> DataFrame:
    """The class report of the test rows; their confusion matrix is written beside it.

    The pair counts (at most classes^2 rows) are computed once and cached, so
    the side output and every part of the report share one scoring pass.
    """
    spark = wf.records.sparkSession
    counts = metrics.pair_counts(_test_predictions(wf, policy)).cache()
    metrics.confusion_matrix(counts).write.mode("overwrite") \
        .parquet(f"{new_work_dir(spark, 'holdout')}/confusion_matrix")
    return metrics.report_with_summary(counts)


def train_and_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout class report of the tree: classes, accuracy, macro and weighted rows.

    Duplicate keys and null features are rejected before fitting; the test
    rows' confusion matrix is stored as a side output.
    """
    return _holdout_report(workflow(spark, base_dir))


def train_and_evaluate_train_vocab(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``train_and_evaluate`` with the vocabulary fitted on training records only;
    test values unseen in training encode as all-zero blocks."""
    return _holdout_report(workflow(spark, base_dir, train_vocab=True), policy="ignore")


def holdout_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test records counted by true and predicted outcome, zeros included."""
    counts = metrics.pair_counts(_test_predictions(workflow(spark, base_dir)))
    return metrics.confusion_matrix(counts).withColumnRenamed("pairs", "records")


def holdout_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows, correct predictions and accuracy of the tree."""
    counts = metrics.pair_counts(_test_predictions(workflow(spark, base_dir)))
    return metrics.accuracy(counts).select(F.col("pairs").alias("test_rows"), "correct", "accuracy")


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact, seeded 80/20 holdout flag of each labelled record."""
    return split_records(spark, base_dir).select("row_id", "is_test")


def _slot_importances(wf: Workflow) -> DataFrame:
    """``(slot, column_name, category, importance)`` of every slot of the feature vector."""
    spark = wf.records.sparkSession
    return (slot_frame(spark, wf.spec, wf.vocab.table).join(slot_importances(wf.model.nodes), "slot", "left")
            .select("slot", "column_name", "category", F.coalesce("importance", F.lit(0.0)).alias("importance")))


def tree_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted tree described per slot: source column, category and importance."""
    wf = workflow(spark, base_dir)
    depth, nodes, _ = read_nodes(spark, wf.model).size_at(MAX_DEPTH)
    size = {"tree_depth": F.lit(depth), "tree_nodes": F.lit(nodes)}
    return _slot_importances(wf).withColumns(size).orderBy("slot")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of each source feature in the fitted tree, ranked.

    MLlib reports one importance per vector slot (normalized to sum to 1);
    the slots of a one-hot block are summed back to their column.  Ties in
    importance rank by column name.
    """
    wf = workflow(spark, base_dir)
    summed = _slot_importances(wf).groupBy("column_name").agg(F.sum("importance").alias("importance"))
    totals = {c: 0.0 for c in wf.spec.features} | {r["column_name"]: r["importance"] for r in summed.collect()}
    ranked = sorted(totals.items(), key=lambda kv: (-round(kv[1], 6), kv[0]))
    rows = [(c, v, i + 1) for i, (c, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "column_name string, importance double, rank int")


def holdout_confusion_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test records counted by campaign, true and predicted outcome, zeros included.

    Counts are combined map-side per (campaign, y, y_pred) before the
    shuffle, so the very large outbound campaign costs one small row per
    task, not a hot partition.
    """
    wf = workflow(spark, base_dir)
    preds = wf.model.predict(wf.test, keep=("row_id", "campaign_code", "y"))
    counts = metrics.pair_counts(preds, groups=("campaign_code",))
    return metrics.confusion_matrix(counts, ("campaign_code",)).withColumnRenamed("pairs", "records")


def predict_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted outcome of each held-out record."""
    return _test_predictions(workflow(spark, base_dir))


def predict_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted outcome of every labelled record, training rows included."""
    wf = workflow(spark, base_dir)
    return wf.model.predict(wf.records, keep=("row_id", "y"))


def train_and_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout flag, true and predicted outcome of every labelled record."""
    wf = workflow(spark, base_dir)
    return wf.model.predict(wf.records, keep=("row_id", "is_test", "y"))


def first_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prediction of the labelled record with the smallest key."""
    wf = workflow(spark, base_dir)
    first = wf.records.orderBy("row_id").limit(1)
    return wf.model.predict(first, keep=("row_id",))


def discrete_tree_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fully grown tree on contact, poutcome and month only, applied to every record."""
    wf = workflow(spark, base_dir, spec=DISCRETE_SPEC)
    return wf.model.predict(wf.records, keep=("row_id", "is_test", "y"))


def tree_fit_continuous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout accuracy of a tree on the ten numeric features only."""
    wf = workflow(spark, base_dir, spec=CONTINUOUS_SPEC)
    counts = metrics.pair_counts(_test_predictions(wf))
    return metrics.accuracy(counts).select(F.col("pairs").alias("test_rows"), "correct", "accuracy")


def predict_pending_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted outcome of clean records still waiting for one."""
    wf = workflow(spark, base_dir)
    with partitions_for(contacts(spark, base_dir)):
        pending = write_keyed_table(clean_narrow(spark, base_dir, ("y", *wf.spec.features)).filter("y is null"), new_work_dir(spark, "pending"), "row_id")
    return wf.model.predict(pending, policy="ignore", keep=("row_id",))


def score_new_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and prediction of each scoring request, unseen values tolerated.

    Requests are matched to the training schema by column name and scored in
    one pass; the scored table is written keyed by ``request_id``, with the
    category values the vocabulary does not know reported beside it.  The
    result is the stored scored table.
    """
    wf = workflow(spark, base_dir)
    out = new_work_dir(spark, "scored-requests")
    features = T.StructType([T.StructField(n, t) for n, t in FEATURE_TYPES])
    requests = table_from_columns(read_table(spark, base_dir, "scoring_requests"), features,
                                  keep=("request_id",)).dropDuplicates(["request_id"])
    unseen_values(requests, wf.spec, wf.vocab.table) \
        .write.mode("overwrite").parquet(f"{out}/unseen_values")
    return write_keyed_table(score_requests(wf.model, requests), f"{out}/scored", "request_id")


def served_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """By month, how many scored requests have an outcome by now, and how many of these were predicted rightly."""
    times = read_table(spark, base_dir, "scoring_requests").select("request_id", "requested_at").dropDuplicates(["request_id"])
    scored = score_new_records(spark, base_dir).filter("status = 'scored'").join(times, "request_id")
    return metrics.served_accuracy(scored, settled_outcomes(read_table(spark, base_dir, "request_outcomes"), "request_id"))


def check_scorable(model: Classifier | Workflow, records: DataFrame, key: str) -> None:
    """Raise naming a column and value if any record has a null feature or an
    unseen category value; reads the records once per check, writes nothing."""
    spec = model.spec
    unseen = unseen_values(records, spec, model.vocab.table, key).limit(1).collect()
    if unseen:
        raise ValueError(f"column {unseen[0]['column_name']!r} holds value "
                         f"{unseen[0]['value']!r}, which the fitted vocabulary does not know")
    any_null = F.lit(None).cast("string")
    for c in reversed(spec.features):
        any_null = F.when(quoted(c).isNull(), F.lit(c)).otherwise(any_null)
    hit = records.select(quoted(key), any_null.alias("_c")).filter(F.col("_c").isNotNull()) \
        .limit(1).collect()
    if hit:
        raise ValueError(f"column {hit[0]['_c']!r} holds null (record {hit[0][0]}); "
                         "the error policy cannot encode it")


def score_strict(model: Classifier, records: DataFrame, key: str) -> DataFrame:
    """Predictions under the error policy, after checking every record first."""
    check_scorable(model, records, key)
    return model.predict(records, policy="error", keep=(key,))


def score_new_records_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring requests under the error policy: fails on a null or unseen value."""
    requests = read_table(spark, base_dir, "scoring_requests").dropDuplicates(["request_id"])
    # The vocabulary tells whether the requests can be encoded, so no tree is fitted in vain.
    wf = workflow(spark, base_dir, fit=False)
    check_scorable(wf, requests, "request_id")
    return fit_classifier(wf.train, wf.spec, wf.vocab).predict(requests, policy="error", keep=("request_id",))


def score_records(model: Classifier, records: DataFrame, key: str,
                  policy: str = "ignore") -> DataFrame:
    """``(key, y_pred)`` for arbitrary records; their label column is ignored."""
    if policy == "error":
        return score_strict(model, records, key)
    return model.predict(records, policy=policy, keep=(key,))


def save_and_reload_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of the fitted model and of its saved-and-reloaded copy, side by side."""
    wf = workflow(spark, base_dir)
    path = new_work_dir(spark, "model")
    save_classifier(wf.model, path, policy="error")
    first = wf.model.predict(wf.records, keep=("row_id",) + wf.spec.features)
    first.withColumnRenamed(PREDICTION, "y_pred_fitted").write.parquet(f"{path}/predictions")
    fresh = spark.newSession()
    loaded = load_classifier(fresh, path)
    both = loaded.predict(fresh.read.parquet(f"{path}/predictions"), keep=("row_id", "y_pred_fitted"))
    return both.select("row_id", "y_pred_fitted", F.col(PREDICTION).alias("y_pred_loaded"))


def fit_and_save(spark: SparkSession, base_dir: str, path: str) -> Classifier:
    """Fit the tree of ``train_and_evaluate`` and save it (ignore policy) at ``path``."""
    wf = workflow(spark, base_dir)
    save_classifier(wf.model, path, policy="ignore")
    return wf.model

