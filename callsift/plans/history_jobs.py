"""Jobs that compare calls and requests with what came before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsift.operators.contact_history import contact_features
from callsift.operators.drift import feature_drift
from callsift.operators.ingest import normalize_columns
from callsift.plans.common import clean_narrow, labelled
from callsift.sources.tables import read_table
from callsift.spec import CATEGORICAL, NUMERIC


def derive_contact_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean call's number in its campaign, and the client's calls before that campaign."""
    return contact_features(clean_narrow(spark, base_dir, ("client_ref", "campaign_code", "called_at", "y")))


def feature_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each feature of the scoring requests has moved from the labelled records."""
    requests = read_table(spark, base_dir, "scoring_requests").dropDuplicates(["request_id"])
    return feature_drift(labelled(spark, base_dir), normalize_columns(requests, CATEGORICAL), NUMERIC, CATEGORICAL)
