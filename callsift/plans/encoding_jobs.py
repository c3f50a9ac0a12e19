"""Jobs that describe and apply the feature encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators import encoding, profiling
from callsift.plans.common import labelled, roles_spec, split_records
from callsift.session import new_work_dir
from callsift.sources.tables import read_table, write_keyed_table
from callsift.spec import CONTACT_SPEC


def category_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct values of each categorical feature, with their index."""
    spec = roles_spec(spark, base_dir)
    return encoding.vocabulary_frame(labelled(spark, base_dir), spec.categorical)


def category_vocabulary_train_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vocabulary fitted on the training part of the holdout split only."""
    spec = roles_spec(spark, base_dir)
    train = split_records(spark, base_dir, spec).filter(~F.col("is_test"))
    return encoding.vocabulary_frame(train, spec.categorical)


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and share of each categorical value."""
    spec = roles_spec(spark, base_dir)
    return profiling.category_counts(labelled(spark, base_dir), spec.categorical)


def _fitted(spark: SparkSession, base_dir: str):
    """The spec, the stored labelled records and the slot layout of their values."""
    spec = roles_spec(spark, base_dir)
    records = write_keyed_table(labelled(spark, base_dir, spec.features), new_work_dir(spark, "labelled"), spec.key)
    vocab = encoding.vocabulary_frame(records, spec.categorical)
    return spec, records, encoding.slot_frame(spark, spec, vocab)


def slot_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source column and category of every slot of the feature vector."""
    return _fitted(spark, base_dir)[2]


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hot slot of each record's value in each categorical column."""
    spec, records, slots = _fitted(spark, base_dir)
    return encoding.one_hot_long(records, spec, slots, spec.key)


def one_hot_encode_ignore_unknown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring requests' hot slots; null for values outside the vocabulary."""
    spec, _, slots = _fitted(spark, base_dir)
    requests = read_table(spark, base_dir, "scoring_requests").dropDuplicates(["request_id"])
    return encoding.one_hot_long(requests, spec, slots, "request_id")


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-zero entries of each record's assembled feature vector."""
    spec, records, slots = _fitted(spark, base_dir)
    return encoding.assembled_long(records, spec, slots, spec.key)


def label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class ids of the outcome labels, with record counts."""
    return encoding.label_frame(labelled(spark, base_dir, ()), CONTACT_SPEC.label)


def unseen_category_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category values in scoring requests that the vocabulary does not know."""
    spec = roles_spec(spark, base_dir)
    vocab = encoding.vocabulary_frame(labelled(spark, base_dir), spec.categorical)
    requests = read_table(spark, base_dir, "scoring_requests").dropDuplicates(["request_id"])
    return encoding.unseen_values(requests, spec, vocab)


def constant_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features with a single value over all labelled records."""
    return profiling.constant_features(labelled(spark, base_dir), CONTACT_SPEC.features)


def approx_numeric_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles at the 31 split candidates of a 32-bin search."""
    return profiling.numeric_quantiles(labelled(spark, base_dir), CONTACT_SPEC.numeric)


def approx_category_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values per categorical column; sizes the encoding."""
    return profiling.category_cardinality(labelled(spark, base_dir), CONTACT_SPEC.categorical)
