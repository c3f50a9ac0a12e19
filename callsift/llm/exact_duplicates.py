"""Exact duplicates by recipes: lists of content-defined chunks.

Texts are cut where their own bytes say so.  Each distinct chunk gets an
identifier, and texts are equal when their ordered lists of identifiers are.
After the first pass only digests and lists move between tasks, never texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm.tables import read_documents, stored
from callsift.llm.words import SPACES, mix, utf8

#: A cut follows a byte in 2**CUT_BITS on average, LEAST bytes after the last cut at least and MOST at most.
CUT_BITS, LEAST, MOST = 11, 512, 16384
_GEAR = (mix(np.arange(256, dtype=np.uint64) + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)
_AT_ONCE = 1 << 20
RECIPES = "doc_id bigint, points bigint, text_sha256 string, chunks array<struct<short:bigint,digest:binary>>"


def cut_points(text: bytes) -> list[int]:
    """Ends of a text's chunks; whether a place can be a cut depends on the 32 bytes before it."""
    data, places = np.frombuffer(text, np.uint8), []
    for at in range(0, len(data), _AT_ONCE):
        low = max(0, at - 31)
        h = _GEAR[data[low:at + _AT_ONCE]]
        for step in (1, 2, 4, 8, 16):
            h[step:] += h[:-step] << np.uint32(step)
        places.append(np.flatnonzero(h[at - low:] >> np.uint32(32 - CUT_BITS) == 0) + at + 1)
    cuts, last = [], 0
    for place in [*(np.concatenate(places).tolist() if places else []), len(data)]:
        while place - last > MOST:
            last += MOST
            cuts.append(last)
        if place - last >= LEAST or place == len(data) > last:
            cuts.append(place)
            last = place
    return cuts


def recipes(docs: DataFrame) -> DataFrame:
    """A row for each ``doc_id``, ``text``: code points, digest of the text without white space, and its chunks."""
    def cook(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            out = []
            for i, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                bare = text.translate(None, SPACES)
                cuts = cut_points(bare)
                digests = [hashlib.sha256(bare[a:b]).digest() for a, b in zip([0, *cuts], cuts)]
                out.append({"doc_id": i, "points": len(text.decode()), "text_sha256": hashlib.sha256(bare).hexdigest(),
                            "chunks": [{"short": int.from_bytes(d[:8], "little", signed=True), "digest": d} for d in digests]})
            chunk = pa.struct([("short", pa.int64()), ("digest", pa.binary())])
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("doc_id", pa.int64()), ("points", pa.int64()), ("text_sha256", pa.string()), ("chunks", pa.list_(chunk))]))

    return docs.select("doc_id", "text").mapInArrow(cook, RECIPES)


def identified(rows: DataFrame) -> DataFrame:
    """``row`` and ``recipe``, the ordered identifiers, from ``row`` and ``chunks``.

    A chunk's identifier is the first eight bytes of its digest where one
    chunk alone has these, which the full digest verifies.  Others that share
    them get the digest's rank among these besides.
    """
    parts = rows.select("row", F.posexplode("chunks").alias("at", "chunk")).select("row", "at", "chunk.*")
    known = parts.select("short", "digest").distinct()
    rank = F.row_number().over(Window.partitionBy("short").orderBy("digest"))
    clashes = known.withColumn("rank", rank).filter("rank > 1")
    named = parts.join(clashes, ["short", "digest"]).groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("at", "rank"))).alias("ranks"))
    plain = F.transform("chunks", lambda c: c["short"])
    ranked = F.transform("chunks", lambda c, i: F.coalesce(F.element_at("ranks", i), F.lit(1)).cast("bigint"))
    return (rows.join(named, "row", "left")
            .withColumn("recipe", F.when(F.col("ranks").isNull(), plain).otherwise(F.concat(plain, ranked)))
            .drop("ranks", "chunks"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``doc_id``, ``text``, the row that stays of those with an equal text.

    Texts are equal when they differ in ASCII white space at most; a null is an
    empty text.  Of equal ones the longest original stays, then the smallest
    id, a null being larger than any; of rows that tie in both, one stays.
    """
    rows = stored(recipes(docs).withColumn("row", F.monotonically_increasing_id()), "recipes")
    listed = stored(identified(rows), "identified")
    best = F.min(F.struct((-F.col("points")).alias("points"), F.col("doc_id").isNull().alias("unknown"), "doc_id", "row"))
    groups = listed.groupBy("recipe").agg(best.alias("best"), F.count("*").alias("group_size"))
    return listed.join(groups, "recipe").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def find_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_duplicates(read_documents(spark, base_dir))
