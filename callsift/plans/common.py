"""Shared steps of the jobs: reading, cleaning, splitting, fitting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators import ingest
from callsift.operators.encoding import Vocabulary, fit_vocabulary
from callsift.operators.model import Classifier, TreeParams, fit_classifier
from callsift.operators.split import holdout_split
from callsift.session import new_work_dir
from callsift.sources.tables import partitions_for, read_table, write_keyed_table
from callsift.spec import CONTACT_SPEC, FEATURES, LABEL, FeatureSpec

TEST_SIZE = 0.2
SPLIT_SEED = 42


def contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "contact_history")


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.clean_contacts(contacts(spark, base_dir))


def clean_narrow(spark: SparkSession, base_dir: str, columns) -> DataFrame:
    """``(row_id, columns...)`` of the clean records, shuffling only those columns."""
    return ingest.clean_columns(contacts(spark, base_dir), columns)


def labelled(spark: SparkSession, base_dir: str, columns=FEATURES) -> DataFrame:
    """Key, label and ``columns`` of the clean records whose outcome is known."""
    return clean_narrow(spark, base_dir, (LABEL, *columns)).filter(F.col(LABEL).isNotNull())


def spec_from_roles(roles: DataFrame, columns, key: str = "row_id",
                    label: str = "y") -> tuple[FeatureSpec, list[tuple[str, str, int]]]:
    """The feature spec declared by a column-role table, checked against ``columns``.

    Every column not declared 'key', 'label' or 'ignore' is a feature:
    categorical if declared so, otherwise numeric.  Returns the spec and the
    ``(column_name, role, ordinal)`` of each feature in table order.
    """
    declared = {r["column_name"]: r["role"] for r in roles.collect()}
    missing = sorted(set(declared) - set(columns))
    if missing:
        raise ValueError(f"roles name missing columns: {missing}")
    feats = [(c, "categorical" if declared.get(c) == "categorical" else "numeric", i + 1)
             for i, c in enumerate(columns)
             if declared.get(c) not in ("key", "label", "ignore")]
    spec = FeatureSpec(key, label,
                       tuple(c for c, r, _ in feats if r == "numeric"),
                       tuple(c for c, r, _ in feats if r == "categorical"))
    return spec, feats


def roles_spec(spark: SparkSession, base_dir: str) -> FeatureSpec:
    roles = read_table(spark, base_dir, "feature_roles")
    return spec_from_roles(roles, contacts(spark, base_dir).columns)[0]


@dataclass
class Workflow:
    """Labelled records with their holdout flag, the vocabulary and the fitted tree."""

    records: DataFrame       # labelled clean records plus ``is_test``, stored
    spec: FeatureSpec
    vocab: Vocabulary
    model: Classifier | None

    @property
    def train(self) -> DataFrame:
        return self.records.filter(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.records.filter(F.col("is_test"))


def split_records(spark: SparkSession, base_dir: str, spec: FeatureSpec = CONTACT_SPEC) -> DataFrame:
    """Key, label, features and campaign of the labelled records, with ``is_test``.

    They are written anew for each run, so the passes that follow share one
    ingest and later runs see later data.
    """
    with partitions_for(contacts(spark, base_dir)):
        records = write_keyed_table(labelled(spark, base_dir, (*spec.features, "campaign_code")),
                                    new_work_dir(spark, "labelled"), spec.key)
    return holdout_split(records, spec.key, TEST_SIZE, SPLIT_SEED, features=spec.features)


def workflow(spark: SparkSession, base_dir: str, spec: FeatureSpec = CONTACT_SPEC,
             train_vocab: bool = False, fit: bool = True,
             params: TreeParams = TreeParams()) -> Workflow:
    """Clean, split, fit the vocabulary (on all or on training records) and the tree."""
    records = split_records(spark, base_dir, spec)
    source = records.filter(~F.col("is_test")) if train_vocab else records
    vocab = fit_vocabulary(source, spec.categorical)
    wf = Workflow(records, spec, vocab, None)
    if fit:
        wf.model = fit_classifier(wf.train, spec, vocab, params)
    return wf
