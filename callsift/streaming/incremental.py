"""Windowed incremental ingest of call records, with commits and resume.

The raw table is processed in successive load windows of ``loaded_at``.  The
state holds the current version of every record seen so far, valid or not,
with its quarantine reason, in buckets by ``row_id``.  Each window is committed to
the buckets of its own records, beside the versions that they hold, and a run ends
by merging these buckets: a later version replaces the stored one, an earlier or
equal one changes nothing (a max-of-struct over ``loaded_at``, which is idempotent,
so re-running a window is harmless).  So a run over many windows writes a record
twice for each of its versions at most, and not once for each window.  Other buckets
keep their files.  A commit names the greatest ``loaded_at`` that the state holds, and a later run
goes on from that time, included, since more rows of the same window may have come.

Windows are aligned to a fixed origin and only those with rows are merged; a
window's rows are read with a ``loaded_at`` range filter that Parquet pushes down
to the scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators.ingest import Ingested, current_versions, split_validated, validated_versions
from callsift.sources.tables import partitions_for
from callsift.spec import KEY
from callsift.streaming.bucketed import BUCKETS, open_table

ORIGIN = datetime(1970, 1, 1)


def filled_windows(raw: DataFrame, size: timedelta, since: datetime | None) -> list[tuple[datetime, datetime, datetime]]:
    """Start, end and greatest ``loaded_at`` of each window with rows from ``since`` on."""
    if since is not None:
        raw = raw.filter(F.col("loaded_at") >= _ntz(since))
    seconds = int(size.total_seconds())
    number = F.floor(F.timestamp_diff("SECOND", _ntz(ORIGIN), F.col("loaded_at")) / seconds)
    found = raw.filter(F.col("loaded_at").isNotNull()).groupBy(number.alias("i")).agg(F.max("loaded_at").alias("last")).collect()
    starts = [(ORIGIN + size * r["i"], r["last"]) for r in sorted(found)]
    return [(max(start, since) if since else start, start + size, last) for start, last in starts]


def _ntz(t: datetime):
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def run_incremental_ingest(spark: SparkSession, raw: DataFrame, root: str,
                           window: timedelta = timedelta(days=90),
                           max_windows: int | None = None, buckets: int = BUCKETS) -> Ingested:
    """Process the rows since the last commit, then return clean table and quarantine.

    ``max_windows`` stops early (as a stopped run would); calling again resumes.
    """
    table = open_table(spark, root, KEY, buckets)
    since = datetime.fromisoformat(table.note) if table.note else None
    with partitions_for(raw):
        for start, end, last in filled_windows(raw, window, since)[:max_windows]:
            rows = raw.filter((F.col("loaded_at") >= _ntz(start)) & (F.col("loaded_at") < _ntz(end)))
            table = table.add(current_versions(validated_versions(rows)), last.isoformat())
        if table.unmerged:
            table = table.replace(current_versions(table.read(table.unmerged)), table.unmerged, table.note)
    state = table.read()
    return split_validated(validated_versions(raw.limit(0)) if state is None else state, raw.columns)
