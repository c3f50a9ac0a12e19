"""Quality rules judged by document and by host.

Each document is measured against a few rules.  Failures are added up by host,
and each host's rate is drawn towards that of all hosts by a beta prior fitted
to them, so that a host with a few documents isn't judged on these alone.  The
hosts' verdicts are joined back to their documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.tables import read_documents, stored
from callsift.llm.words import _IS_SPACE, portions, shingles, split_words, utf8

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


@dataclass(frozen=True)
class Rules:
    """Limits; a document beyond one of them fails."""

    least_words: int = 10
    most_repeated_percent: int = 20    # words within repeated windows of five words, of all words
    most_symbols_percent: int = 10     # symbols, of all words
    host_failures: float = 0.5         # a host with a higher rate than this is rejected whole


def measure_texts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The measures of each text; a word is a run of characters other than ASCII white space.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier
    line, ``n_repeat_words`` the words in windows of five that occur twice or
    more in the text, the first time included.
    """
    words = split_words(texts)
    n = len(texts)
    sums = lambda flags: np.add.reduceat(flags, words.bounds[:-1], dtype=np.int64) if n else np.zeros(0, np.int64)
    letters = ~_IS_SPACE[words.data] & ((words.data & 0xC0) != 0x80)

    hashes, text, first = shingles(words, WINDOW, short=False)
    order = np.lexsort((hashes, text))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(order) + 1, bool)
    again[1:-1] = same
    again = first[order[again[1:] | again[:-1]]] if len(order) else first
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW, -1)
    repeated = np.cumsum(covered[:-1]) > 0

    def copied_lines(t: bytes) -> int:
        lines = [x for x in t.split(b"\n") if x.strip()]
        return len(lines) - len(set(lines))

    return {"n_words": words.counts, "word_chars": sums(letters), "n_symbols": sums(_IS_SYMBOL[words.data]),
            "n_dup_lines": np.array([copied_lines(t) for t in texts], np.int64),
            "n_repeat_words": np.bincount(words.text[repeated], minlength=n)}


def measured(text: Column) -> Column:
    """A struct of the measures; a null text has no words."""
    @F.arrow_udf("struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">")
    def measure(texts):
        import pyarrow as pa

        found = [measure_texts(some) for some in portions(utf8(texts))]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([f[m] for f in found]), pa.int64()) for m in MEASURES],
                                          names=list(MEASURES))

    return measure(text)


def host_rates(judged: DataFrame, weight: float = 10.0) -> DataFrame:
    """``host``, ``n_docs`` and ``failure_rate`` from rows of ``host`` and ``failed``.

    The beta prior has the mean rate of the hosts and, by the method of
    moments, a weight in documents that is larger the less the hosts differ.
    Where their variance tells nothing, as with a single host, the prior
    weighs ``weight`` documents.
    """
    hosts = stored(judged.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("bigint")).alias("n_failed")),
                   "hosts")
    rate = F.col("n_failed") / F.col("n_docs")
    n, docs, failed, squares = hosts.agg(F.count("*"), F.sum("n_docs"), F.sum("n_failed"),
                                         F.sum(rate * rate * F.col("n_docs"))).first()
    mean = (failed + 0.5) / (docs + 1) if docs else 0.5
    # Of the spread between hosts, chance alone makes up mean * (1 - mean) * n / docs.
    spread = squares / docs - (failed / docs) ** 2 - mean * (1 - mean) * n / docs if docs else 0.0
    prior = max(1.0, mean * (1 - mean) / spread - 1) if spread > 0 and n > 1 else weight
    prior = min(prior, 1e6)
    return hosts.select("host", "n_docs", ((F.col("n_failed") + mean * prior) / (F.col("n_docs") + prior)).alias("failure_rate"))


def judge(docs: DataFrame, text: Column, host: Column, rules: Rules = Rules()) -> DataFrame:
    """``doc`` (the whole row), the measures, ``base_failed``, ``failed``, ``failure_rate`` and ``kept``.

    A document stays when it passes every rule and its host isn't rejected.
    Rows without a host are one host.  ``text`` isn't stored unless it is a
    column of ``docs``.
    """
    m = F.col("measures")
    base = (m["n_words"] < rules.least_words) | (100 * m["n_repeat_words"] > rules.most_repeated_percent * m["n_words"])
    noisy = 100 * m["n_symbols"] > rules.most_symbols_percent * m["n_words"]
    return docs.select(F.struct("*").alias("doc"), host.alias("host"), measured(text).alias("measures")).withColumns(
        {"base_failed": base, "failed": base | noisy})


def with_host_verdicts(judged: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``judged`` rows, which must be stored, plus their host's ``failure_rate`` and ``kept``."""
    hosts = host_rates(judged).select(F.col("host").alias("_of"), "failure_rate")
    passed = ~F.col("failed") & (F.col("failure_rate") <= rules.host_failures)
    return judged.join(hosts, F.col("host").eqNullSafe(F.col("_of"))).drop("_of").withColumn("kept", passed)


def judge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's measures, whether it fails the length and repetition rules, and whether it stays."""
    docs = read_documents(spark, base_dir)
    m = judge(docs, F.col("text"), F.col("source"))
    narrow = stored(m.select("doc.doc_id", "host", "measures", "base_failed", "failed"), "measures")
    return with_host_verdicts(narrow).select("doc_id", *[f"measures.{c}" for c in MEASURES], "base_failed", "kept",
                                             "failed", "failure_rate")
