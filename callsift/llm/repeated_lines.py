"""Removing runs of lines that repeat earlier ones, by prefix doubling over line ids.

The corpus is one long sequence of line ids.  Prefix doubling names the runs of
1, 2, 4, ... lines: a run's name is the first place where it stands, so two runs
are equal when their names are, and those with one name are an interval of the
suffix array with that common prefix.  Two overlapping names cover a run of any
length.  Only lines whose runs repeat are carried on to the next length.

A run counts from ``least_words`` words.  Every longer repeated run is made up of
shortest ones that reach it, forwards or backwards, and their lengths follow
from the lines themselves; so these are compared, and their union is the
maximal repeated runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm.mixing import word_count
from callsift.llm.tables import keyed_rows, read_documents, stored

LEAST_WORDS = 50


def line_table(rows: DataFrame, least_words: int) -> DataFrame:
    """A row for each line with a word, from ``key``, ``path`` and ``text``, stored in order.

    ``pos`` numbers lines in the table's order: by file, row and line.  ``ahead`` is
    the length of the shortest run from the line on that has ``least_words``
    words, ``behind`` that of the shortest one that ends with it, 0 where the
    text has too few; ``last`` and ``first`` are those runs' outermost lines
    within the text, and ``room`` the lines from this one to the text's end.
    """
    lines = rows.select("key", "path", F.col("key.row").alias("row"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = lines.select("key", "path", "row", "line", word_count(F.col("content")).alias("words"), F.xxhash64("content").alias("h1"),
                         F.xxhash64(F.lit(1), "content").alias("h2")).filter("words > 0")
    # The windows keep these ranges, as they are partitioned by the same columns.
    lines = lines.repartitionByRange("path", "row")
    text = Window.partitionBy("path", "row")
    upto = F.sum("words").over(text.orderBy("line").rowsBetween(Window.unboundedPreceding, 0))
    lines = lines.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("words"))
    forward = text.orderBy("before").rangeBetween(0, least_words - 1)
    backward = text.orderBy("upto").rangeBetween(1 - least_words, 0)
    total = F.max("upto").over(text)
    lines = lines.select(
        "key", "path", "row", "line", "h1", "h2",
        F.when(total - F.col("before") >= least_words, F.count("*").over(forward)).otherwise(0).alias("ahead"),
        F.when(F.col("upto") >= least_words, F.count("*").over(backward)).otherwise(0).alias("behind"),
        F.max("line").over(forward).alias("last"), F.min("line").over(backward).alias("first"),
        F.count("*").over(text.orderBy("before").rowsBetween(0, Window.unboundedFollowing)).alias("room"),
    ).sortWithinPartitions("path", "row", "line")
    return stored(lines.drop("path", "row").withColumn("pos", F.monotonically_increasing_id()), "lines")


def _named(runs: DataFrame, by: list[str], name: str) -> DataFrame:
    """``runs`` whose columns ``by`` occur more than once, with the smallest ``pos`` of the equal ones."""
    names = runs.groupBy(*by).agg(F.min("pos").alias(name), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    return runs.join(names, by)


def repeated_runs(lines: DataFrame, least_words: int) -> DataFrame:
    """``key``, ``first`` and ``last`` line of the maximal runs that stand earlier in the corpus too."""
    longest = lines.agg(F.max(F.greatest("ahead", "behind"))).first()[0] or 0
    names = stored(_named(lines.select("pos", "room", "h1", "h2"), ["h1", "h2"], "name").select("pos", "room", "name"), "names")
    named, length = names.withColumn("length", F.lit(1)), 1
    while (length := 2 * length) <= longest:
        tail = names.select((F.col("pos") - length // 2).alias("pos"), F.col("name").alias("tail"))
        pairs = names.withColumnRenamed("name", "head").filter(F.col("room") >= length).join(tail, "pos")
        names = stored(_named(pairs, ["head", "tail"], "name").select("pos", "room", "name"), "names")
        named = named.union(names.withColumn("length", F.lit(length)))

    ahead = lines.filter("ahead > 0").select("pos", F.col("ahead").alias("n"), "key", F.col("line").alias("first"), "last")
    behind = lines.filter("behind > 0").select((F.col("pos") - F.col("behind") + 1).alias("pos"), F.col("behind").alias("n"),
                                               "key", "first", F.col("line").alias("last"))
    halves = F.greatest(F.lit(1), *[F.when(F.col("n") >= 2**k, 2**k) for k in range(1, max(2, longest.bit_length()))])
    runs = ahead.union(behind).withColumn("length", halves).withColumn("end", F.col("pos") + F.col("n") - F.col("length"))
    heads = named.select("length", "pos", F.col("name").alias("head"))
    tails = named.select("length", F.col("pos").alias("end"), F.col("name").alias("tail"))
    found = _named(runs.join(heads, ["length", "pos"]).join(tails, ["length", "end"]), ["n", "head", "tail"], "source")
    found = found.filter("source < pos").select("key", "first", "last")
    by_text = Window.partitionBy("key").orderBy("first", "last")
    reach = F.max("last").over(by_text.rowsBetween(Window.unboundedPreceding, -1))
    opens = (F.col("first") > F.coalesce(reach, F.lit(-2)) + 1).cast("int")
    return (found.distinct().withColumn("opens", opens).withColumn("run", F.sum("opens").over(by_text))
            .groupBy("key", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc`` (the whole row), ``text`` without its repeated runs, and the number of ``removed`` lines.

    Runs of whole lines with ``least_words`` words or more that stand earlier in
    the table (by file name, then row), or earlier in the same text, are removed;
    the first copy stays.
    Lines without words don't count, and go with the run around them.  A text
    may become empty; a null text stays null.
    """
    rows = keyed_rows(docs)
    lines = line_table(rows.select("key", "path", "doc.text"), least_words)
    runs = repeated_runs(lines, least_words).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
    ends = F.transform("runs", lambda r: r["last"] + 1)
    starts = F.transform("runs", lambda r: r["first"])
    split = F.split("doc.text", "\n")
    kept = F.arrays_zip(F.concat(F.array(F.lit(0)), ends).alias("a"), F.concat(starts, F.array(F.size(split))).alias("b"))
    pieces = F.flatten(F.transform(kept, lambda r: F.slice(split, r["a"] + 1, r["b"] - r["a"])))
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return rows.join(runs, "key", "left").select(
        "doc", F.when(F.col("runs").isNull(), F.col("doc.text")).otherwise(F.array_join(pieces, "\n")).alias("text"),
        F.coalesce(removed, F.lit(0)).alias("removed"))


def remove_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its text free of runs of lines that the corpus had before."""
    found = without_repeated_lines(read_documents(spark, base_dir))
    return found.select("doc.doc_id", F.col("removed").alias("removed_lines"), "text")
