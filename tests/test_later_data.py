"""Late requests, resumed ingests, new files between two jobs, and missing or further columns."""

from __future__ import annotations

import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callsift.operators.ingest import clean_contacts, ingest_contacts
from callsift.operators.model import fit_classifier
from callsift.operators.encoding import fit_vocabulary
from callsift.operators.outcomes import merge_outcomes
from callsift.plans import encoding_jobs, ingest_jobs, run_jobs
from callsift.sources.tables import PARTITIONS, SHUFFLED_ROWS, partitions_for
from callsift.spec import FeatureSpec
from callsift.streaming.bucketed import open_table
from callsift.streaming.incremental import run_incremental_ingest
from callsift.streaming.outcome_merge import create_contact_table, current_contacts, current_outcomes, start_outcome_merge, update_stream
from callsift.streaming.request_scoring import read_scored, request_stream, start_request_scoring
from tests.conftest import data_dir


@pytest.fixture
def tables(tmp_path):
    """A copy of the small tables, whose files a test may change."""
    shutil.copytree(data_dir("sf0.001"), tmp_path / "tables", copy_function=shutil.copyfile)
    (tmp_path / "tables").chmod(0o755)
    return str(tmp_path / "tables")


def rewritten(spark, tables, name, change):
    """Another folder in which one table is changed."""
    out = f"{tables}-{name}"
    shutil.copytree(tables, out, ignore=shutil.ignore_patterns(f"{name}.parquet"))
    change(spark.read.parquet(f"{tables}/{name}.parquet")).write.parquet(f"{out}/{name}.parquet")
    return out


def test_requests_that_arrive_very_late_are_scored_once(spark, tables, tmp_path):
    contacts = clean_contacts(spark.read.parquet(f"{tables}/contact_history.parquet")).filter("y is not null")
    spec = FeatureSpec("row_id", "y", ("age",), ("contact",))
    model = fit_classifier(contacts, spec, fit_vocabulary(contacts, spec.categorical))
    requests = spark.read.parquet(f"{tables}/scoring_requests.parquet")
    middle = requests.agg(F.percentile_approx(F.col("received_at").cast("timestamp"), 0.5)).first()[0]
    late = F.col("received_at").cast("timestamp") < F.lit(middle)
    for i, part in enumerate((requests.filter(~late), requests.filter(late), requests.limit(5))):
        part.write.parquet(f"{tmp_path}/landing/drop={i}")
        start_request_scoring(model, request_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/scored",
                              f"{tmp_path}/checkpoint").awaitTermination()
    got = [r["request_id"] for r in read_scored(spark, f"{tmp_path}/scored").collect()]
    assert sorted(got) == sorted({r["request_id"] for r in requests.collect()})


def test_an_ingest_goes_on_within_a_half_filled_window(spark, tables, tmp_path):
    raw = spark.read.parquet(f"{tables}/contact_history.parquet")
    times = sorted(r[0] for r in raw.select("loaded_at").collect())
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    for part in (0.3, 0.55, 0.8):
        seen = raw.filter(F.col("loaded_at") <= F.lit(times[int(part * len(times))]))
        got = run_incremental_ingest(spark, seen, f"{tmp_path}/state", timedelta(days=90))
        assert rows(got.clean) == rows(clean_contacts(seen))
    run_incremental_ingest(spark, raw, f"{tmp_path}/state", timedelta(days=90), max_windows=1)
    assert rows(run_incremental_ingest(spark, raw, f"{tmp_path}/state", timedelta(days=90)).clean) == rows(clean_contacts(raw))


def test_later_jobs_see_later_files(spark, tables):
    more = rewritten(spark, tables, "contact_history", lambda df: df)
    count = lambda: sum(r["records"] for r in encoding_jobs.label_index(spark, more).collect())
    before = count()
    encoding_jobs.category_vocabulary_train_only(spark, more).count()
    (spark.read.parquet(f"{tables}/contact_history.parquet").withColumn("row_id", F.col("row_id") + 10**9)
     .write.mode("append").parquet(f"{more}/contact_history.parquet"))
    spark.catalog.refreshByPath(f"{more}/contact_history.parquet")
    assert count() == 2 * before


def test_missing_columns_are_an_error_and_further_ones_are_features(spark, tables):
    unlabelled = rewritten(spark, tables, "contact_history", lambda df: df.drop("y").withColumn("extra", F.lit(1)))
    for job in (ingest_jobs.drop_target, ingest_jobs.select_target):
        with pytest.raises(ValueError, match="no column y"):
            job(spark, unlabelled)
    jobless = rewritten(spark, tables, "scoring_requests", lambda df: df.drop("job"))
    with pytest.raises(ValueError, match="no column job"):
        ingest_jobs.table_from_columns(spark, jobless)
    extra = f"{tables}-extra"
    shutil.copytree(tables, extra, ignore=shutil.ignore_patterns("contact_history.parquet"))
    spark.read.parquet(f"{tables}/contact_history.parquet").withColumn("extra", F.lit(1)).write.parquet(f"{extra}/contact_history.parquet")
    roles = {r["column_name"]: r["role"] for r in ingest_jobs.column_roles(spark, extra).collect()}
    assert roles["extra"] == "numeric" and roles["job"] == "categorical" and "y" not in roles


def test_weighted_recall_is_accuracy(spark):
    tables = data_dir("sf0.01")
    accuracy = {r["run_id"]: r["accuracy"] for r in run_jobs.accuracy(spark, tables).collect()}
    for r in run_jobs.report_averages(spark, tables).filter("average = 'weighted avg'").collect():
        assert abs(r["recall"] - accuracy[r["run_id"]]) < 1e-12


def test_a_session_without_a_checkpoint_folder_is_refused():
    from callsift.session import checkpoint_root

    class Bare:
        """A session that names no folder."""
        class conf:
            get = staticmethod(lambda key, default=None: default)

        class sparkContext:
            getConf = staticmethod(lambda: Bare.conf)
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Bare)


def test_a_small_window_leaves_most_files_as_they_were(spark, tables, tmp_path):
    raw = spark.read.parquet(f"{tables}/contact_history.parquet")
    root = f"{tmp_path}/state"
    run_incremental_ingest(spark, raw, root, timedelta(days=365))
    before = open_table(spark, root, "row_id")
    last = raw.agg(F.max("loaded_at").alias("at"))
    late = raw.limit(3).drop("loaded_at").crossJoin(last.select((F.col("at") + F.expr("interval 200 days")).alias("loaded_at")))
    both = raw.unionByName(late.withColumn("age", F.lit(None).cast("bigint")))
    found = run_incremental_ingest(spark, both, root, timedelta(days=30))
    after = open_table(spark, root, "row_id")
    changed = {b for b in after.folders if before.folders.get(b) != after.folders[b]}
    # The window from which the run goes on holds the last load again, so its buckets are written again too.
    again = raw.join(last, raw["loaded_at"] == last["at"]).count()
    assert 1 <= len(changed) <= 3 + again < len(after.folders)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    expected = ingest_contacts(both)
    assert rows(found.clean) == rows(expected.clean) and rows(found.quarantine) == rows(expected.quarantine)


def test_each_batch_of_reports_updates_the_contact_table(spark, tables, tmp_path):
    clean = clean_contacts(spark.read.parquet(f"{tables}/contact_history.parquet"))
    updates = spark.read.parquet(f"{tables}/outcome_updates.parquet")
    contacts, landing = f"{tmp_path}/contacts", f"{tmp_path}/landing"
    create_contact_table(clean, contacts)
    rows = lambda df: sorted(map(tuple, df.select("row_id", "y", "from_update", "reported_at").collect()), key=repr)
    assert rows(current_outcomes(spark, contacts)) == rows(merge_outcomes(clean, updates.limit(0)))
    few = updates.join(clean, "row_id", "left_semi").select("row_id").limit(1)
    parts = [updates.join(few, "row_id"), updates.filter("update_id % 2 = 0"), updates]
    seen = None
    for i, part in enumerate(parts):
        part.select(*updates.columns).write.parquet(f"{landing}/drop={i}")
        before = open_table(spark, contacts, "row_id").folders
        start_outcome_merge(update_stream(spark, landing), contacts, f"{tmp_path}/checkpoint").awaitTermination()
        after = open_table(spark, contacts, "row_id").folders
        if i == 0:
            assert sum(before[b] != after[b] for b in before) == 1
        seen = part.select(*updates.columns) if seen is None else seen.unionByName(part.select(*updates.columns))
        assert rows(current_outcomes(spark, contacts)) == rows(merge_outcomes(clean, seen))


def test_a_version_is_not_written_again_for_each_later_window(spark, tables, tmp_path):
    raw = spark.read.parquet(f"{tables}/contact_history.parquet")
    found = run_incremental_ingest(spark, raw, f"{tmp_path}/state", timedelta(days=60))
    assert sum(pq.read_metadata(f).num_rows for f in (tmp_path / "state/data").rglob("*.parquet")) <= 2 * raw.count()
    assert not open_table(spark, f"{tmp_path}/state", "row_id").unmerged
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    expected = ingest_contacts(raw)
    assert rows(found.clean) == rows(expected.clean) and rows(found.quarantine) == rows(expected.quarantine)


def test_batches_of_reports_leave_the_other_columns_alone(spark, tables, tmp_path):
    clean = clean_contacts(spark.read.parquet(f"{tables}/contact_history.parquet"))
    updates = spark.read.parquet(f"{tables}/outcome_updates.parquet")
    contacts, landing = f"{tmp_path}/contacts", f"{tmp_path}/landing"
    create_contact_table(clean, contacts)
    updates.write.parquet(f"{landing}/drop=0")
    start_outcome_merge(update_stream(spark, landing), contacts, f"{tmp_path}/checkpoint").awaitTermination()
    assert "job" not in open_table(spark, contacts, "row_id").read().columns
    merged = merge_outcomes(clean, updates)
    rows = lambda df: sorted(map(tuple, df.select(*merged.columns).collect()), key=repr)
    assert rows(current_contacts(spark, contacts)) == rows(merged)


def test_shuffles_follow_the_size_of_the_table(spark):
    before = spark.conf.get(PARTITIONS)
    with partitions_for(spark.range(SHUFFLED_ROWS * 20 + 1)):
        assert spark.conf.get(PARTITIONS) == "21"
    with partitions_for(spark.range(3)):
        assert spark.conf.get(PARTITIONS) == before
    assert spark.conf.get(PARTITIONS) == before
