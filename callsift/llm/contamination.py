"""Benchmark passages in documents, found by one scan with an Aho-Corasick automaton.

Every run of ten terms of a test item is a pattern of the automaton, whose
letters are whole terms.  A document's terms are read once; the words of each
pattern that ends there are marked, and marked words are given back as spans of
the original text.

The automaton is sent to every task, so its size is bounded: items are dealt
into blocks of at most about ``BLOCK_BYTES`` of text, each with an automaton and
a scan of its own.  Common test sets fit into one block.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import repeat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.text import quoted
from callsift.llm.tables import keyed_rows, read_documents, stored
from callsift.llm.terms import term_places, terms
from callsift.llm.words import utf8

WINDOW = 10
BLOCK_BYTES = 2 << 20
FOUND = ("struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>,"
         "items:array<string>>")


class Patterns:
    """The automaton over the windows of some items, given as (id, text in UTF-8).

    A term is written as two letters from separate alphabets, so that a match
    can only start with a term and no state has many ways on.
    """

    NO_TERM = "\0\0"

    def __init__(self, items, window: int = WINDOW):
        import ahocorasick

        read = [(item, terms(text)) for item, text in items]
        known = sorted({t for _, found in read for t in found})
        base = math.isqrt(len(known)) + 1
        self.letters = {t: chr(1 + i // base) + chr(1 + base + i % base) for i, t in enumerate(known)}
        windows: dict[str, tuple[int, set]] = {}
        for item, found in read:
            letters = [self.letters[t] for t in found]
            for i in range(max(1, len(found) - window + 1) if found else 0):
                part = letters[i:i + window]
                windows.setdefault("".join(part), (len(part), set()))[1].add(item)
        self.automaton = ahocorasick.Automaton()
        for key, found in windows.items():
            self.automaton.add_word(key, found)
        if windows:
            self.automaton.make_automaton()

    def scan(self, text: bytes) -> dict:
        """Number of terms, the spans of marked ones and the ids of the items that marked them."""
        words = terms(text)
        ranges, items = [], set()
        if self.letters and words:
            for at, (length, ids) in self.automaton.iter("".join(map(self.letters.get, words, repeat(self.NO_TERM)))):
                items |= ids
                last = at // 2
                first = last - length + 1
                while ranges and first <= ranges[-1][1] + 1:
                    first = min(first, ranges.pop()[0])
                ranges.append((first, last))
        return {"n_words": len(words), "spans": _in_text(text, ranges), "items": sorted(items - {None})}


def _in_text(text: bytes, ranges: list[tuple[int, int]]) -> list[dict]:
    """Ranges of words with the code points at which they start and end in the text."""
    if not ranges:
        return []
    places = term_places(text)
    spans, at, chars = [], 0, 0
    for first, last in ranges:
        start, end = places[first][0], places[last][1]
        begin = chars + len(text[at:start].decode("utf-8", "replace"))
        chars, at = begin + len(text[start:end].decode("utf-8", "replace")), end
        spans.append({"first": first, "last": last, "start": begin, "end": chars})
    return spans


def merge_spans(spans: list[dict]) -> list[dict]:
    """Spans of one text, found by several scans, without overlaps and joined where they touch."""
    merged: list[dict] = []
    for s in sorted(spans, key=lambda s: (s["first"], s["last"])):
        if merged and s["first"] <= merged[-1]["last"] + 1:
            if s["last"] > merged[-1]["last"]:
                merged[-1] |= {"last": s["last"], "end": s["end"]}
        else:
            merged.append(dict(s))
    return merged


def _scanned(text: Column, patterns) -> Column:
    """``found`` of each text by the automaton of a broadcast ``Patterns``."""
    @F.arrow_udf(FOUND)
    def scan(texts):
        import pyarrow as pa

        span = pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")])
        found = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])
        return pa.array([patterns.value.scan(t) for t in utf8(texts)], found)

    return scan(text)


def _merged(spans: Column) -> Column:
    @F.udf(FOUND.split("spans:")[1].split(",items")[0])
    def merge(found):
        return merge_spans([s.asDict() for s in found])

    return merge(spans)


def _blocks(benchmark: DataFrame, block_bytes: int):
    """Ids and texts of the items in blocks of about ``block_bytes`` of text."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // block_bytes))
    items = benchmark.filter("text is not null").select(F.col("item_id").cast("string").alias("id"), F.encode("text", "UTF-8").alias("text"))
    for b in range(n):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == b)
        yield b + 1 == n == 1, [(r["id"], bytes(r["text"])) for r in part.collect()]


def contaminated_spans(docs: DataFrame, text: str, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc`` (the whole row) and ``found``: number of terms, marked spans and the ids of occurring items.

    A span has its first and last term and the code points of ``text`` where it
    starts and ends.  ``benchmark`` has ``item_id`` and ``text``.  An item with
    fewer than ten terms, but one at least, is one pattern; a null or empty item
    is none.  Null texts have no terms.  Items without an id mark terms, but
    aren't named; rows equal in id are one item.
    """
    spark = docs.sparkSession
    rows, scans = None, []
    for single, items in _blocks(benchmark, block_bytes):
        patterns = spark.sparkContext.broadcast(Patterns(items))
        if single:
            return docs.select(F.struct("*").alias("doc"), _scanned(quoted(text), patterns).alias("found"))
        rows = rows or keyed_rows(docs)
        scans.append(stored(rows.select("key", _scanned(F.col("doc").getField(text), patterns).alias("found")), "scan"))
        patterns.destroy()
    found = reduce(DataFrame.unionByName, scans).groupBy("key").agg(F.struct(
        F.max("found.n_words").alias("n_words"), _merged(F.flatten(F.collect_list("found.spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items")).alias("found"))
    return rows.join(found, "key").select("doc", "found")


def find_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its number of terms, of terms within benchmark passages, and the items that occur in it."""
    benchmark = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    hit = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    return contaminated_spans(docs, "text", benchmark).select(
        "doc.doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "found.spans")
