"""Near duplicates by ProbMinHash over word shingles.

Texts are compared by the sets of their five-word shingles.  Signatures of equal
bands nominate pairs, and the sets themselves decide.  In a band's group, texts
are compared with a few central ones instead of each with each: a group of
edited copies has its original, or what is nearest to it, in most of its bands'
groups, and the copies that are near to others are near to that one.

That leaves out some pairs, which a prefix filter then finds exactly.  Shingles
have one order for all texts, rare ones first.  Two similar sets share one of the
first shingles of each, so texts of different classes that do are compared too.
"""

from __future__ import annotations

import hashlib
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm.tables import discard, keyed_rows, read_documents, stored
from callsift.llm.words import Words, mix, portions, shingles, split_words, utf8

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Texts with a similarity of 0.8 share one of the bands with a probability of 0.9999.
BANDS, ROWS = 24, 5


#: Central texts with which the others of a group are compared.
CENTRES = 3

#: Documents, about, by which frequent shingles are told, and in how many of them these are.
SAMPLE, FREQUENT = 10_000, 3

#: 64-bit numbers in a text's parities, which rule out most pairs of texts of up to about 4,000 words.
PARITIES = 32


def distinct_shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted: 48-bit hash and text index."""
    hashes, text, _ = shingles(words, k)
    packed = np.sort((text.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    packed = packed[np.append(True, packed[1:] != packed[:-1])[:len(packed)]]
    return packed & np.uint64(2**48 - 1), (packed >> np.uint64(48)).astype(np.int64)


def signatures(elements: np.ndarray, text: np.ndarray, weight: np.ndarray, n: int, m: int) -> np.ndarray:
    """ProbMinHash signatures, ``n`` texts by ``m`` places.

    Each element arrives again and again by a Poisson process whose rate is its
    weight, each time at one of the places; the first to arrive at a place
    holds it.  An element stops once it is later than the last place was taken.
    Elements and times come from hashes, so two texts agree in a place with a
    probability equal to their probability Jaccard similarity.
    """
    taken = np.full(n * m, np.inf)
    holder = np.zeros(n * m, np.uint64)
    time, arrival, step = np.zeros(len(elements)), 0, np.array([0x9E3779B97F4A7C15], np.uint64)
    while len(elements):
        arrival += 1
        drawn = mix(elements + step * np.uint64(arrival))
        time = time - np.log(((drawn >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52) / weight
        place = text * m + (mix(drawn + np.uint64(1)) % np.uint64(m)).astype(np.int64)
        early = np.flatnonzero(time < taken[place])
        np.minimum.at(taken, place[early], time[early])
        won = early[time[early] == taken[place[early]]]
        holder[place[won]] = elements[won]
        alive = time < taken.reshape(n, m).max(axis=1)[text]
        elements, text, weight, time = elements[alive], text[alive], weight[alive], time[alive]
    return holder.reshape(n, m)


def band_keys(held: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A key for each band of a signature's places."""
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(held), 1))
    for r in range(rows):
        keys = mix(keys + held[:, r::rows][:, :bands])
    return keys


def parities(elements: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Bits of each text, dealt to its elements by hash: whether an odd number of them has the bit.

    Two texts differ in no more bits than there are elements that only one of them has.
    """
    bits = np.zeros(n * PARITIES, np.uint64)
    bit = elements % np.uint64(64 * PARITIES)
    np.bitwise_xor.at(bits, text * PARITIES + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return bits


def frequent_shingles(texts: DataFrame, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several documents of a sample of ``text`` have, sorted, and in how many they are.

    They only set the order of shingles, by which the work varies and the result doesn't.
    """
    @F.arrow_udf("array<bigint>")
    def distinct(column):
        import pyarrow as pa

        parts = []
        for some in portions(utf8(column)):
            elements, of = distinct_shingles(split_words(some), k)
            parts.append(pa.ListArray.from_arrays(pa.array([0, *np.bincount(of, minlength=len(some)).cumsum()], pa.int32()),
                                                  pa.array(elements.view(np.int64))))
        return pa.concat_arrays(parts)

    some = texts.sample(min(1.0, SAMPLE / max(1, texts.count())), seed=1)
    found = (some.select(F.explode(distinct("text")).alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"))
             .filter(F.col("n") >= FREQUENT).toArrow())
    shingle, n = (found[c].to_numpy() for c in ("shingle", "n"))
    order = np.argsort(shingle)
    return shingle[order].astype(np.uint64), n[order].astype(np.int64)


def first_shingles(elements: np.ndarray, text: np.ndarray, n: int, frequent: tuple[np.ndarray, np.ndarray],
                   similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text, rare ones first, of which any set with the similarity has one; and their texts."""
    known, times = frequent
    rank = np.zeros(len(elements), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, elements), len(known) - 1)
        rank = np.where(known[at] == elements, times[at], 0)
    order = np.lexsort((elements, rank, text))
    sizes = np.bincount(text, minlength=n)
    place = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text]
    front = place <= (sizes - np.ceil(similarity * sizes - 1e-6))[text]
    return elements[order][front], text[front]


def signed(text: Column, frequent: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.uint64), np.zeros(0, np.int64)),
           similarity: float = SIMILARITY, k: int = SHINGLE_WORDS, bands: int = BANDS, rows: int = ROWS) -> Column:
    """``struct<print, bands, shingles, front, parities>`` of each text.

    These are a digest of the words, band keys, sorted shingles, the first of them, and their parities.
    """
    @F.arrow_udf("struct<print:binary,bands:array<bigint>,shingles:array<int>,front:array<bigint>,parities:array<bigint>>")
    def sign(texts):
        import pyarrow as pa

        parts = []
        for some in portions(utf8(texts)):
            words = split_words(some)
            ends = np.cumsum(words.counts)
            prints = [hashlib.blake2b(words.hashes[a:b], digest_size=16).digest() for a, b in zip([0, *ends], ends)]
            elements, of = distinct_shingles(words, k)
            # Equal weights: texts agree in a place as often as their sets are similar, however often a shingle repeats.
            keys = band_keys(signatures(elements, of, np.ones(len(of)), len(some), bands * rows), bands, rows)
            full = words.counts > 0
            keys = pa.ListArray.from_arrays(pa.array([0, *np.where(full, bands, 0).cumsum()], pa.int32()),
                                            pa.array(keys[full].ravel().view(np.int64)))
            low = (elements & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
            sets = pa.ListArray.from_arrays(pa.array([0, *np.bincount(of, minlength=len(some)).cumsum()], pa.int32()), pa.array(low))
            front, owner = first_shingles(elements, of, len(some), frequent, similarity)
            front = pa.ListArray.from_arrays(pa.array([0, *np.bincount(owner, minlength=len(some)).cumsum()], pa.int32()),
                                             pa.array(front.view(np.int64)))
            odd = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * PARITIES, pa.int32()),
                                           pa.array(parities(elements, of, len(some)).view(np.int64)))
            parts.append(pa.StructArray.from_arrays([pa.array(prints, pa.binary()), keys, sets, front, odd],
                                                    names=["print", "bands", "shingles", "front", "parities"]))
        return pa.concat_arrays(parts)

    return sign(text)


def candidate_pairs(texts: DataFrame, similarity: float, centres: int) -> DataFrame:
    """Pairs ``a`` < ``b`` to be compared, from ``node``, ``n`` (shingles) and ``bands``.

    A text is the more central, the more texts share its bands.  Each band's
    group is dealt into ``centres`` parts by a hash, and each part's most central
    text is compared with the whole group.
    """
    keys = texts.select("node", "n", F.explode("bands").alias("band"))
    groups = keys.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    shared = stored(keys.join(groups, "band"), "bands")
    central = shared.groupBy("node").agg(F.sum("size").alias("score"))
    part = F.pmod(F.xxhash64("node"), F.lit(centres))
    own = F.struct("score", "node", "n")
    top = shared.join(central, "node").groupBy("band").agg(
        *[F.max(F.when(part == i, own)).alias(f"c{i}") for i in range(centres)])
    top = top.select("band", F.explode(F.array_compact(F.array(*[f"c{i}" for i in range(centres)]))).alias("c"))
    alike = F.least("n", "c.n") >= F.lit(similarity) * F.greatest("n", "c.n")
    pairs = stored(shared.join(top, "band").filter((F.col("node") != F.col("c.node")) & alike)
                   .select(F.least("node", "c.node").alias("a"), F.greatest("node", "c.node").alias("b")).distinct(), "pairs")
    discard(shared)
    return pairs


def missed_pairs(texts: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of different classes that may have the similarity; none that has it is left out.

    ``texts`` has ``node``, ``n`` (shingles) and ``front``, and ``classes`` has
    ``node`` and ``class``.  If a shingle is the first that two sets share, both
    have all other common ones after it, so its place in a set limits the size
    of the other (``most``).
    """
    most = F.floor((F.col("n") - F.col("place")) * F.lit((1 + similarity) / similarity) - F.col("n") + F.lit(1e-6))
    fronts = texts.select("node", "n", F.posexplode("front").alias("place", "shingle")).select("shingle", "node", most.cast("int").alias("most"))
    shared = fronts.withColumn("times", F.count("*").over(Window.partitionBy("shingle"))).filter("times > 1").drop("times")
    shared = stored(shared, "shared")
    known = stored(shared.join(classes.join(texts.select("node", "n"), "node"), "node"), "classed")
    discard(shared)
    mixed = known.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    between = stored(known.join(mixed.select("shingle"), "shingle"), "between-classes")
    discard(known)
    one, two = (between.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "class", "n", "most")]) for x in "ab")
    fit = (F.col("node_a") < F.col("node_b")) & (F.col("class_a") != F.col("class_b"))
    fit &= (F.col("n_a") <= F.col("most_b")) & (F.col("n_b") <= F.col("most_a"))
    pairs = stored(one.join(two, "shingle").filter(fit).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct(), "pairs")
    discard(between)
    return pairs


@contextmanager
def bloom_filters(spark: SparkSession):
    """Let Spark filter a join's larger side before its shuffle, whatever the sizes of both sides."""
    prefix = "spark.sql.optimizer.runtime.bloomFilter."
    wanted = {"enabled": "true", "applicationSideScanSizeThreshold": "1", "creationSideThreshold": "1t"}
    before = {name: spark.conf.get(prefix + name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(prefix + name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(prefix + name, value)


def rows_in_pairs(texts: DataFrame, pairs: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``texts`` whose ``node`` is in a pair, stored.

    Most texts are in no pair, so a Bloom filter over the nodes in pairs, of a
    fixed size, keeps most rows from being shuffled.
    """
    ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "ends")
    with bloom_filters(texts.sparkSession):
        # Spark makes a filter only from a side that has a condition; this one is always true.
        own = stored(texts.join(ends.filter(F.col("node") < F.lit(2**63 - 1)), "node", "left_semi"), purpose)
    discard(ends)
    return own


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sets of shingles have the similarity at least.

    ``texts`` has ``node``, ``n``, ``parities`` and ``shingles``.  The parities
    first rule out pairs that differ too much, so that few sets are moved.
    """
    own = rows_in_pairs(texts.select("node", "n", "parities"), pairs, "parities")
    one, two = (own.select(F.col("node").alias(x), F.col("n").alias(f"n{x}"), F.col("parities").alias(f"p{x}")) for x in "ab")
    differ = F.aggregate(F.zip_with("pa", "pb", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    most = F.lit((1 - similarity) / (1 + similarity)) * (F.col("na") + F.col("nb")) + F.lit(1e-6)
    possible = stored(pairs.join(one, "a").join(two, "b").filter(differ <= most).select("a", "b"), "possible")
    discard(own)
    own = rows_in_pairs(texts.select("node", "shingles"), possible, "shingles")
    one, two = (own.select(F.col("node").alias(x), F.col("shingles").alias(f"s{x}")) for x in "ab")
    common = F.size(F.array_intersect("sa", "sb"))
    found = stored(possible.join(one, "a").join(two, "b")
                   .filter(common >= F.lit(similarity) * (F.size("sa") + F.size("sb") - common)).select("a", "b"), "similar")
    discard(own, possible)
    return found


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, for each node with a link.

    Each round first ties every node's larger neighbours, then its smaller
    ones, to the smallest of them, until only stars are left.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    mark = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    seen = None
    while (now := links.agg(*mark).first()) != seen:
        seen = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = stored(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        done, links = links, stored(smaller.union(least.select("a", "m")).distinct(), "links")
        discard(done, larger)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(rows: DataFrame, id_column: str, similarity: float = SIMILARITY) -> DataFrame:
    """``key`` and ``id`` of each row of ``doc`` and ``key``, with ``class_id``, ``class_size`` and ``kept``.

    Texts linked by similar ones, directly or over others, are a class.  The
    row with the smallest id stays, a null being larger than any, and gives the
    class its id.  Rows with equal words are always one class, and so are those
    without any, a null text included; a text of fewer than five words equals
    only such.
    """
    frequent = frequent_shingles(rows.select("doc.text"))
    rows = stored(rows.select("key", F.col("doc").getField(id_column).alias("id"), signed(F.col("doc.text"), frequent, similarity).alias("s"))
                  .select("key", "id", "s.*", F.size("s.shingles").alias("n"), F.monotonically_increasing_id().alias("row")), "signatures")
    texts = stored(rows.groupBy("print").agg(F.min("row").alias("node")), "texts")
    nodes = rows.withColumnRenamed("row", "node")
    first = nodes.select("node", "n", "bands").join(texts.select("node"), "node", "left_semi")
    pairs = candidate_pairs(first, similarity, CENTRES)
    near = connected(similar_pairs(pairs, nodes, similarity))
    classes = stored(texts.join(near, "node", "left").select("node", F.coalesce("root", "node").alias("class")), "classes")
    missed = missed_pairs(nodes.select("node", "n", "front"), classes, similarity)
    links = similar_pairs(missed, nodes, similarity)
    near = connected(links.union(classes.filter("node != class")))
    classes = texts.join(near, "node", "left").select("print", F.coalesce("root", "node").alias("class"))
    members = stored(rows.select("key", "id", "print").join(classes, "print").drop("print"), "members")
    discard(rows)
    best = members.groupBy("class").agg(F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "key")).alias("best"),
                                        F.count("*").alias("class_size"))
    return members.join(best, "class").select("key", "id", F.col("best.id").alias("class_id"), "class_size",
                                              (F.col("key") == F.col("best.key")).alias("kept"))


def find_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and whether it stays."""
    return near_duplicates(keyed_rows(read_documents(spark, base_dir)), "doc_id").select(
        F.col("id").alias("doc_id"), "class_id", "class_size", "kept")
