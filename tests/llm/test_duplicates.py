"""Exact and near duplicates and repeated lines against plain versions on small tables."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from callsift.llm import exact_duplicates, near_duplicates, repeated_lines
from callsift.llm.words import shingles, split_words


def prose(draw, n: int) -> list[str]:
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


def test_exact_groups_and_the_row_that_stays(spark, documents):
    draw = random.Random(2)
    long = " ".join(prose(draw, 9000))
    rows = [(5, "a b", "s"), (3, "ab", "s"), (9, "a  b", "s"), (4, " ab ", "s"), (1, None, None), (2, "", "s"), (0, " \n", "s"),
            (7, "a b", "s"), (20, long, "s"), (21, long.replace(" ", "\n", 5), "s"), (22, long + "x", "s"),
            (30, "same", "s"), (30, "same", "s"), (None, "same", "s"), (40, "Same", "s")]
    got = exact_duplicates.find_exact_duplicates(spark, documents(rows)).collect()
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(bare(t), []).append((-len(t or ""), i is None, i or 0, i))
    want = sorted(((i, min(groups[bare(t)])[3], len(groups[bare(t)]), hashlib.sha256(bare(t).encode()).hexdigest()) for i, t, _ in rows), key=repr)
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got), key=repr) == want
    kept = [r for r in got if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)
    assert exact_duplicates.find_exact_duplicates(spark, documents([])).count() == 0


def test_chunks_survive_a_shift():
    text = " ".join(prose(random.Random(4), 20_000)).encode()
    cut = lambda t: {t[a:b] for a, b in zip([0, *exact_duplicates.cut_points(t)], exact_duplicates.cut_points(t))}
    assert b"".join(text[a:b] for a, b in zip([0, *exact_duplicates.cut_points(text)], exact_duplicates.cut_points(text))) == text
    assert len(cut(text) & cut(b"new start " + text)) > 0.8 * len(cut(text))
    assert exact_duplicates.cut_points(b"") == [] and max(map(len, cut(b"a" * 100_000))) <= exact_duplicates.MOST


def test_chunks_that_share_a_short_identifier_stay_apart(spark):
    rows = [(1, [(7, b"x"), (8, b"z")]), (2, [(7, b"y"), (8, b"z")]), (3, [(7, b"x"), (8, b"z")])]
    df = spark.createDataFrame(rows, "row bigint, chunks array<struct<short:bigint,digest:binary>>")
    got = {r["row"]: r["recipe"] for r in exact_duplicates.identified(df).collect()}
    assert got[1] == got[3] != got[2]


def similarity(a: str, b: str, k: int = 5) -> float:
    of = lambda t: {tuple(t.split()[i:i + k]) for i in range(max(1, len(t.split()) - k + 1))}
    return len(of(a) & of(b)) / len(of(a) | of(b))


def test_near_duplicates_are_the_connected_texts(spark, documents):
    draw = random.Random(6)
    texts = []
    for _ in range(25):
        base = prose(draw, draw.randint(40, 300))
        texts.append(" ".join(base))
        for _ in range(draw.randint(0, 6)):
            copy = list(base)
            for _ in range(draw.randint(0, len(base) // 25)):
                copy[draw.randrange(len(copy))] = "edited" + str(draw.random())
            texts.append(" ".join(copy))
    texts += ["one two three", "one  two three ", "one two", "", None, " "]
    order = list(range(len(texts)))
    draw.shuffle(order)
    group = {i: i for i in order}
    for i in order:
        for j in order:
            a, b = texts[i] or "", texts[j] or ""
            if i < j and similarity(a, b) >= 0.8:
                old, new = group[j], group[i]
                group = {k: new if g == old else g for k, g in group.items()}
    want = {}
    for i, g in group.items():
        want.setdefault(g, set()).add(i)
    got = {}
    folder = documents([(i, texts[i], "s") for i in order])
    result = near_duplicates.find_near_duplicates(spark, folder).collect()
    for r in result:
        got.setdefault(r["class_id"], set()).add(r["doc_id"])
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))
    assert all(r["kept"] == (r["doc_id"] == min(got[r["class_id"]])) and r["class_size"] == len(got[r["class_id"]]) for r in result)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == set(got)


def test_pairs_that_meet_only_through_a_template_are_found(spark, documents):
    draw = random.Random(12)
    template = prose(draw, 150)
    texts = []
    for _ in range(120):
        own = prose(draw, 30)
        texts += [" ".join(template + own), " ".join(template + own[:14] + prose(draw, 16))]
    assert similarity(texts[0], texts[1]) >= 0.8 > similarity(texts[0], texts[2])
    got = near_duplicates.find_near_duplicates(spark, documents(list(zip(range(240), texts, "s" * 240)))).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i - i % 2 for i in range(240)}


def test_near_duplicates_of_odd_tables(spark, documents):
    assert near_duplicates.find_near_duplicates(spark, documents([])).count() == 0
    rows = [(None, "a b c d e f g", "s"), (3, "a b c d e f g", "s"), (3, "a b c d e f g", "s"), (4, "other words here", None)]
    got = sorted(((r["doc_id"], r["class_id"], r["kept"]) for r in near_duplicates.find_near_duplicates(spark, documents(rows)).collect()), key=repr)
    assert got == [(3, 3, False), (3, 3, True), (4, 4, True), (None, 3, False)]


def test_signatures_estimate_probability_jaccard():
    draw = np.random.default_rng(1)
    common = draw.integers(1, 2**47, 300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([common, draw.integers(1, 2**47, 100, dtype=np.uint64)])) for _ in range(2)]
    weights = [1.0 + (s % np.uint64(3)).astype(float) for s in sets]
    of = np.repeat([0, 1], [len(s) for s in sets])
    held = near_duplicates.signatures(np.concatenate(sets), of, np.concatenate(weights), 2, 4000)
    w = [dict(zip(s.tolist(), x.tolist())) for s, x in zip(sets, weights)]
    both, either = w[0].keys() & w[1].keys(), w[0].keys() | w[1].keys()
    exact = sum(w[0][d] for d in both) / sum(max(w[0].get(d, 0), w[1].get(d, 0)) for d in either)
    assert abs((held[0] == held[1]).mean() - exact) < 0.03


def test_parities_differ_in_no_more_bits_than_the_sets_have_own_elements():
    draw = np.random.default_rng(3)
    for own in (0, 1, 7, 60, 500, 4000):
        common = draw.integers(1, 2**48, 300, dtype=np.uint64)
        sets = [np.unique(np.concatenate([common, draw.integers(1, 2**48, n, dtype=np.uint64)])) for n in (own, own // 2)]
        bits = near_duplicates.parities(np.concatenate(sets), np.repeat([0, 1], [len(s) for s in sets]), 2).reshape(2, -1)
        differ = int(np.bitwise_count(bits[0] ^ bits[1]).sum())
        apart = len(np.setxor1d(*sets))
        # Of 2,048 bits, so many are flipped an odd number of times on average.
        assert 0.85 * 1024 * (1 - np.exp(-apart / 1024)) - 4 <= differ <= apart


def test_repetition_changes_no_signature(spark):
    draw = random.Random(8)
    text, footer = " ".join(prose(draw, 100)), " ".join(prose(draw, 15))
    rows = [(" ".join([text] + [footer] * n),) for n in (2, 50, 200)]
    got = spark.createDataFrame(rows, "text string").select(near_duplicates.signed(F.col("text")).alias("s")).select("s.bands").distinct()
    assert got.count() == 1


def test_words_and_shingles_tell_texts_apart():
    texts = [b"a b c d e f", b"", b"b c d e f", b"a b", b"b a", b" a\tb ", b"x" * 600_000 + b" a b c d e f"]
    words = split_words(texts)
    assert words.counts.tolist() == [6, 0, 5, 2, 2, 2, 7]
    hashes, text, _ = shingles(words, 5)
    own = [hashes[text == i].tolist() for i in range(len(texts))]
    assert own[0][1:] == own[2] and own[3] == own[5] != own[4] and own[6][1:] == own[0] and not own[1]


def plain_removal(texts: list[str | None], least: int) -> list[str | None]:
    """Compare each run of lines with every earlier place."""
    seqs = [[(k, x) for k, x in enumerate((t or "").split("\n")) if x.split()] for t in texts]
    places = [(i, k) for i, s in enumerate(seqs) for k in range(len(s))]
    gone = set()
    for at, (i, k) in enumerate(places):
        for j, m in places[:at]:
            n = 0
            while k + n < len(seqs[i]) and m + n < len(seqs[j]) and seqs[i][k + n][1] == seqs[j][m + n][1]:
                n += 1
            if n and sum(len(x.split()) for _, x in seqs[i][k:k + n]) >= least:
                gone |= {(i, line) for line in range(seqs[i][k][0], seqs[i][k + n - 1][0] + 1)}
    return [t if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_repeated_runs_go_and_first_copies_stay(spark, documents, seed):
    draw = random.Random(seed)
    lines = [" ".join(prose(draw, draw.randint(1, 6))) for _ in range(12)] + [""]
    texts = ["\n".join(draw.choices(lines, k=draw.randint(0, 12))) for _ in range(20)]
    texts += ["\n".join(texts[0].split("\n") + ["end"]), None, "", lines[0] * 3, lines[0] * 3]
    folder = documents([(i, t, "s") for i, t in enumerate(texts)], parts=1)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    order = [r["doc_id"] for r in docs.collect()]
    want = dict(zip(order, plain_removal([texts[i] for i in order], 10)))
    got = {r["doc"]["doc_id"]: r["text"] for r in repeated_lines.without_repeated_lines(docs, 10).collect()}
    assert got == want
    assert corpus_pipeline.remove_repeated_lines(spark, docs, folder).columns == docs.columns


def test_the_copy_in_the_earliest_row_stays_on_many_partitions(spark, documents):
    draw = random.Random(3)
    passages = [" ".join(prose(draw, 60)) for _ in range(40)]
    folder = documents([(i, f"{passages[i % 40]}\n{i}", "s") for i in range(400)])
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    order = [r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy(place).select("doc_id").collect()]
    first = {i % 40: i for i in reversed(order)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = repeated_lines.remove_repeated_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {r["doc_id"] for r in got if not r["removed_lines"]} == set(first.values())


def test_long_passages_go_and_short_lines_stay(spark, documents):
    draw = random.Random(9)
    passage, short = " ".join(prose(draw, 60)), "A line that many share."
    rows = [(i, f"{short}\n{' '.join(prose(draw, 80))}\n{passage}\n{short}", "s") for i in range(6)]
    got = repeated_lines.remove_repeated_lines(spark, documents(rows)).collect()
    assert sum(passage in r["text"] for r in got) == 1 and all(r["text"].count(short) >= 1 for r in got)
    assert repeated_lines.remove_repeated_lines(spark, documents([])).count() == 0
