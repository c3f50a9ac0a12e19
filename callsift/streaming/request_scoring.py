"""Streaming scoring of requests with a saved encoder and tree.

Redelivered requests are dropped by ``request_id``, however late they come, and
no request is dropped for being late.  So the state holds every id seen; it is
kept by RocksDB on the executors' disks, not in their memory, and survives
restarts in the checkpoint.
Results go to a Parquet file sink, whose commit log makes each micro-batch
land exactly once.  Scoring is a per-row transform, so micro-batch
boundaries change no prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from callsift.operators.model import Classifier, score_requests
from callsift.spec import SCORING_REQUESTS_SCHEMA


def request_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1000) -> DataFrame:
    return (spark.readStream.schema(SCORING_REQUESTS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_request_scoring(model: Classifier, requests: DataFrame, out_dir: str,
                          checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    unique = requests.dropDuplicates(["request_id"])
    scored = score_requests(model, unique)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    conf = requests.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)
