"""Streaming ingest of CSV drops into the typed call-record table.

The source delivers raw lines ``(file_name, line_no, line)`` with every line
of a file in the same micro-batch, so each batch is parsed exactly as the
batch parser parses whole files, and once.  Valid rows and rejected lines are
written together under a folder per batch id; a re-run of a batch after a
restart overwrites its own folder, so nothing is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from callsift.sources.csv_drops import ParsedDrops, parse_csv_lines, write_parsed
from callsift.spec import RAW_CSV_LINES_SCHEMA


def raw_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Raw lines from Parquet drop files arriving in ``landing_dir``, read with the declared schema."""
    return (spark.readStream.schema(RAW_CSV_LINES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


def start_csv_ingest(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start the ingest; returns the running query."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_parsed(batch, f"{out_dir}/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str) -> ParsedDrops:
    """Valid rows and rejected lines of all batches."""
    schema = parse_csv_lines(spark.createDataFrame([], RAW_CSV_LINES_SCHEMA)).lines.schema
    return ParsedDrops(spark.read.schema(schema.add("batch", T.LongType())).parquet(out_dir).drop("batch"))
