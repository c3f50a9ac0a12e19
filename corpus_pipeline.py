"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes the documents that the stage before has written, and returns
documents with the same columns; the last one adds their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm import bpe, mixing, near_duplicates, quality, repeated_lines
from callsift.llm.tables import keyed_rows, read_documents, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host isn't rejected."""
    judged = stored(quality.judge(docs, F.col("text"), F.col("source")), "judged")
    return quality.with_host_verdicts(judged).filter("kept").select("doc.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the runs of lines that stand earlier in the corpus; ``n_chars`` follows the text."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    found = repeated_lines.without_repeated_lines(docs)
    return found.select([new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    rows = keyed_rows(docs)
    dropped = near_duplicates.near_duplicates(rows, "doc_id").filter("not kept").select("key")
    return rows.join(dropped, "key", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target asks for, from never to three times."""
    packed = docs.select(F.struct("*").alias("doc"))
    mixed = mixing.with_copies(packed, mixing.word_count(F.col("doc.text")), F.col("doc.source"),
                               [F.col("doc.doc_id"), F.xxhash64("doc.text")])
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its ids in ``token_ids``, or that name with underscores after it if it is taken."""
    name = "token_ids"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, bpe.encoded(F.col("text"), bpe.vocabulary(bpe.BYTE_VOCABULARY)))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written and read again."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
