"""Streaming merge of outcome reports into the clean call records.

The contact table is kept in buckets by ``row_id``.  Beside each record's stored
outcome it holds the summary of its latest reports, the one that the batch merge
computes: their time, and whether any of them says yes or no.  Each micro-batch
rewrites the buckets of the records that it reports on, so the table is current
after every batch.  The other columns, which no report changes, are stored once in
a table of their own.

Summaries are combined by the latest time, which doesn't depend on arrival order,
micro-batch boundaries or repeats.  So however late a report arrives, the table
ends up equal to the batch result, and a batch that is run again after a restart
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsift.functions.text import quoted
from callsift.operators.outcomes import latest_report_summary, settle, valid_updates
from callsift.spec import KEY, LABEL, OUTCOME_UPDATES_SCHEMA
from callsift.streaming.bucketed import BUCKETS, open_table

RECORDS = "records"         # below the contact table: the columns that stay as they are
SUMMARY = ("reported_at", "any_yes", "any_no")


def update_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1000) -> DataFrame:
    return (spark.readStream.schema(OUTCOME_UPDATES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


def create_contact_table(clean: DataFrame, table_dir: str, buckets: int = BUCKETS) -> None:
    """Store the clean records, without reports yet; a table that is there already stays as it is."""
    spark = clean.sparkSession
    table, records = open_table(spark, table_dir, KEY, buckets), open_table(spark, f"{table_dir}/{RECORDS}", KEY, buckets)
    if table.number == 0:
        if records.number == 0:
            records = records.replace(clean, set())
        types = dict(zip(SUMMARY, ("timestamp_ntz", "boolean", "boolean")))
        table.replace(records.read().select(KEY, LABEL, *[F.lit(None).cast(t).alias(f"_{c}") for c, t in types.items()]), set())


def merge_reports(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """``stored`` records with their summaries brought up to date by new reports."""
    new = latest_report_summary(valid_updates(reports))
    time, old = F.col("reported_at"), F.col("_reported_at")
    later, equal = time.isNotNull() & (old.isNull() | (time > old)), time == old
    merged = {f"_{c}": F.when(later, F.col(c)).when(equal, F.col(c) | F.col(f"_{c}")).otherwise(F.col(f"_{c}")) for c in SUMMARY[1:]}
    return (stored.join(new, KEY, "left").withColumns(merged | {"_reported_at": F.when(later, time).otherwise(old)})
            .select(*[quoted(c) for c in stored.columns]))


def start_outcome_merge(updates: DataFrame, table_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Upsert the reports of each micro-batch into the contact table at ``table_dir``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table = open_table(batch.sparkSession, table_dir, KEY)
        touched = table.touched(valid_updates(batch))
        if touched:
            table.replace(merge_reports(table.read(touched), batch), touched, str(batch_id))

    writer = updates.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_outcomes(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(row_id, y, from_update, reported_at)`` of every record of the contact table."""
    stored = open_table(spark, table_dir, KEY).read()
    return settle(stored.withColumnsRenamed({f"_{c}": c for c in SUMMARY}))


def current_contacts(spark: SparkSession, table_dir: str) -> DataFrame:
    """``current_outcomes`` with the records' other columns."""
    outcomes, records = current_outcomes(spark, table_dir), open_table(spark, f"{table_dir}/{RECORDS}", KEY).read()
    return outcomes if records is None else outcomes.join(records.drop(LABEL), KEY)
