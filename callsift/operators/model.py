"""The classification tree: fitting, scoring, saving and loading.

A fitted ``Classifier`` is an encoder and a stored tree.  The tree is in the form
in which Spark ML saves its own, so ``pipeline`` gives both as one Spark ML
``PipelineModel``.  Predictions come from ``tree_paths``, which needs neither that
nor the one-hot vectors: a category's index says which of its slots is hot.
Class ids are the labels' ranks in ascending order, so a leaf with tied counts
predicts the first label.

``tree_growth`` finds the splits.  One-hot slots are two-valued, so they need no
thresholds; numeric features get up to ``max_bins - 1`` candidate thresholds.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.text import quoted
from callsift.operators.encoding import (
    Vocabulary, category_input, encoder_pipeline, numeric_input, prepare_features,
)
from callsift.operators.tree_growth import PART_ROWS, grow_tree
from callsift.operators.tree_paths import predicted, read_paths
from callsift.session import new_work_dir
from callsift.spec import FeatureSpec

# Tree settings: Gini impurity, grown as deep as Spark ML allows, no pruning.
MAX_DEPTH = 30
MAX_BINS = 32
SEED = 444206279        # drawn once; another seed draws other candidate thresholds
PREDICTION = "y_pred"


@dataclass(frozen=True)
class TreeParams:
    max_depth: int = MAX_DEPTH
    max_bins: int = MAX_BINS
    seed: int = SEED
    min_instances_per_node: int = 1
    part_rows: int = PART_ROWS      # records of a node below which one task grows the tree


@dataclass
class Classifier:
    """An encoder and a stored tree, with the feature spec and label set."""

    spec: FeatureSpec
    vocab: Vocabulary
    labels: tuple[str, ...]
    path: str                                       # of the tree
    params: TreeParams = TreeParams()
    saved: tuple[str, PipelineModel] | None = None  # policy and encoder, as loaded

    @property
    def widths(self) -> tuple[int, ...]:
        """The slots of each categorical feature."""
        return tuple(self.vocab.widths[self.vocab.columns.index(c)] for c in self.spec.categorical)

    @property
    def inputs(self) -> list[str]:
        """The columns of ``encoded_records`` that the tree looks at."""
        return [numeric_input(i) for i in range(len(self.spec.numeric))] + [category_input(i) for i in range(len(self.spec.categorical))]

    @property
    def nodes(self) -> DataFrame:
        """The stored nodes, numbered in preorder."""
        return self.vocab.table.sparkSession.read.parquet(f"{self.path}/data")

    @cached_property
    def tree(self) -> DecisionTreeClassificationModel:
        """The tree as Spark ML's model, which the driver holds whole."""
        folder = new_work_dir(self.vocab.table.sparkSession, "tree")
        store_tree(self, folder)
        return DecisionTreeClassificationModel.load(folder)

    @cached_property
    def paths(self):
        """The tree's ``TreePaths``, broadcast."""
        return self.vocab.table.sparkSession.sparkContext.broadcast(read_paths(self.nodes, len(self.spec.numeric), self.widths))

    def check_policy(self, policy: str) -> None:
        if self.saved and self.saved[0] != policy:
            raise ValueError(f"the model was saved with the policy {self.saved[0]!r}")

    def encoder(self, policy: str) -> PipelineModel:
        self.check_policy(policy)
        return self.saved[1] if self.saved else encoder_pipeline(self.spec, self.vocab, policy)

    def pipeline(self, policy: str = "error") -> PipelineModel:
        """Encoder, tree and label names as Spark ML stages, for the rows of ``prepare_features``."""
        stages = self.encoder(policy).stages
        return PipelineModel(stages=[*stages, self.tree, IndexToString(inputCol="prediction", outputCol=PREDICTION, labels=list(self.labels))])

    def predict(self, df: DataFrame, policy: str = "error", keep=()) -> DataFrame:
        """``keep`` columns plus ``y_pred`` for every row of ``df``."""
        self.check_policy(policy)
        return self.predict_encoded(encoded_records(df, self.spec, self.vocab, policy, keep), keep)

    def predict_encoded(self, rows: DataFrame, keep=()) -> DataFrame:
        """As ``predict``, for rows of ``encoded_records``."""
        return rows.select(*[quoted(c) for c in keep], predicted(self.paths, self.labels)(*self.inputs).alias(PREDICTION))

    def used_values(self) -> DataFrame:
        """The vocabulary rows on whose slots the tree splits; no other value can change a prediction."""
        table = self.vocab.table
        starts = table.sparkSession.createDataFrame(list(self.vocab.starts(self.spec).items()), "column_name string, start int")
        used = self.nodes.filter("leftChild >= 0").select(F.col("split.featureIndex").alias("slot")).distinct()
        return (table.join(F.broadcast(starts), "column_name").withColumn("slot", F.col("start") + F.col("category_index"))
                .join(used, "slot", "left_semi").select("column_name", "category_index", "value"))


def encoded_records(df: DataFrame, spec: FeatureSpec, vocab: Vocabulary, policy: str = "error", keep=()) -> DataFrame:
    """``prepare_features`` as the tree reads them: null numbers fail under ``error`` and are NaN under ``ignore``."""
    numeric = [numeric_input(i) for i in range(len(spec.numeric))]
    return prepare_features(df, spec, vocab, policy, keep).select(
        *[quoted(c) for c in keep], *[F.coalesce(c, _missing(policy)).alias(c) for c in numeric],
        *[category_input(i) for i in range(len(spec.categorical))])


def _missing(policy: str):
    return F.raise_error(F.lit("a numeric feature is null")).cast("double") if policy == "error" else F.lit(float("nan"))


def fit_classifier(train: DataFrame, spec: FeatureSpec, vocab: Vocabulary, params: TreeParams = TreeParams(), policy: str = "error",
                   encoded: DataFrame | None = None) -> Classifier:
    """Fit the tree on labelled training rows; under ``error``, nulls and unknown values fail.

    ``encoded`` has the same rows and their label as ``encoded_records``, if they are stored already.
    """
    counts = {r["label"]: r["count"] for r in train.groupBy(quoted(spec.label).alias("label")).count().collect()}
    if None in counts:
        raise ValueError("training rows must carry a label")
    labels = tuple(sorted(counts))
    model = Classifier(spec, vocab, labels, new_work_dir(train.sparkSession, "tree"), params)
    class_id = F.array_position(F.lit(list(labels)), quoted(spec.label)).cast("int") - 1
    rows = encoded_records(train, spec, vocab, policy, keep=(spec.label,)) if encoded is None else encoded
    numbers = train.select(*[F.coalesce(quoted(c).cast("double"), _missing(policy)).alias(numeric_input(i)) for i, c in enumerate(spec.numeric)])
    grow_tree(rows.select(*model.inputs, class_id.alias("_label")), numbers, sum(counts.values()), model.inputs[len(spec.numeric):], "_label",
              model.widths, len(labels), f"{model.path}/data", params.min_instances_per_node, params.max_depth, params.max_bins, params.seed,
              params.part_rows)
    return model


def _one_leaf(spark: SparkSession, slots: int, labels: tuple[str, ...], params: TreeParams) -> DecisionTreeClassificationModel:
    """A Spark ML tree with the settings, vector size and classes of ``params`` and the labels, fitted on one record."""
    row = spark.createDataFrame([(Vectors.sparse(slots, {}), labels[0])], ["features", "label"])
    indexed = StringIndexerModel.from_labels(list(labels), inputCol="label", outputCol="_label", handleInvalid="error").transform(row)
    return DecisionTreeClassifier(
        featuresCol="features", labelCol="_label", impurity="gini",
        maxDepth=params.max_depth, maxBins=params.max_bins, seed=params.seed,
        minInstancesPerNode=params.min_instances_per_node, minInfoGain=0.0).fit(indexed)


def store_tree(model: Classifier, path: str) -> None:
    """Store the tree where ``DecisionTreeClassificationModel.load`` finds it; its nodes don't pass through the driver."""
    spark = model.vocab.table.sparkSession
    stub = new_work_dir(spark, "tree-settings")
    _one_leaf(spark, len(model.spec.numeric) + sum(model.widths), model.labels, model.params).save(stub)
    spark.read.text(f"{stub}/metadata").coalesce(1).write.mode("overwrite").text(f"{path}/metadata")
    model.nodes.write.mode("overwrite").parquet(f"{path}/data")


def save_classifier(model: Classifier, path: str, policy: str = "ignore") -> None:
    """Save encoder and tree, each as Spark ML's own models are, plus the spec and the values they need.

    Under ``ignore`` these are the values on which the tree splits; ``error``
    has to know the whole vocabulary.
    """
    spark = model.vocab.table.sparkSession
    model.encoder(policy).write().overwrite().save(f"{path}/pipeline")
    store_tree(model, f"{path}/tree")
    values = model.used_values() if policy == "ignore" else model.vocab.table
    values.select("column_name", "value", "category_index").write.mode("overwrite").parquet(f"{path}/vocabulary")
    meta = {"spec": model.spec.to_json(), "columns": model.vocab.columns, "widths": model.vocab.widths,
            "labels": list(model.labels), "policy": policy, "params": asdict(model.params)}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/meta")


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load a saved classifier; it predicts with the saved values and tree themselves."""
    encoder = PipelineModel.read().session(spark).load(f"{path}/pipeline")
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    vocab = Vocabulary(tuple(meta["columns"]), tuple(meta["widths"]), spark.read.parquet(f"{path}/vocabulary"))
    return Classifier(FeatureSpec.from_json(meta["spec"]), vocab, tuple(meta["labels"]), f"{path}/tree", TreeParams(**meta["params"]),
                      (meta["policy"], encoder))


def score_requests(model: Classifier, requests: DataFrame, key: str = "request_id") -> DataFrame:
    """``(key, status, y_pred)`` under the ignore policy; null features are rejected.

    One pass: rows with a null feature are still run through the encoder but get status ``rejected_null_feature`` and a null
    prediction.  Works on batch and streaming frames alike.
    """
    spec = model.spec
    any_null = F.lit(False)
    for c in spec.features:
        any_null = any_null | quoted(c).isNull()
    flagged = requests.withColumn("_rejected", any_null)
    scored = model.predict(flagged, policy="ignore", keep=(key, "_rejected"))
    return scored.select(
        quoted(key),
        F.when(F.col("_rejected"), "rejected_null_feature").otherwise("scored").alias("status"),
        F.when(F.col("_rejected"), F.lit(None).cast("string")).otherwise(F.col(PREDICTION))
        .alias(PREDICTION))
