"""Benchmark passages, importance draws and conversation repair against plain versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from callsift.llm import contamination, importance
from callsift.llm.conversation_repair import NEXT, repair_report
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return TERM.findall((text or "").translate(LOWER))


@pytest.fixture
def tables(documents, spark):
    """Documents and benchmark items made up for the test, with odd rows among them."""
    def write(docs, items):
        folder = documents([(i, t, "host") for i, t in docs])
        spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
        return folder
    return write


QUESTION = "What is the Capital of France, and how many people live there today?"
LONG = " ".join(f"w{i}" for i in range(60_000))
DOCS = [(1, f"Intro. {QUESTION} Outro"), (2, QUESTION.upper().replace(" ", "\n\n")), (3, "the capital of france"), (4, None), (5, ""),
        (6, f"{LONG} ÉTÉ-2024 {QUESTION}"), (7, "ÉTÉ 2024"), (7, "ÉTÉ 2024"), (8, "été 2024"), (9, "...!"),
        (10, "alpha beta " * 30), (-3, "what is the capital of france and how many people live here")]
ITEMS = [(1, QUESTION), (10, QUESTION + " Paris"), (2, "ÉTÉ 2024"), (3, None), (4, " .. "), (5, "alpha beta " * 6), (5, "a second text"),
         (None, "people live here")]


def marked(docs, items, window=10):
    """What each document shares with the items, by comparing all windows."""
    patterns = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            patterns.setdefault(tuple(w[i:i + window]), set()).add(item)
    lengths = {len(p) for p in patterns}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in patterns:
                    hit |= set(range(i, i + n))
                    found |= patterns[tuple(w[i:i + n])]
        names = sorted(str(i) for i in found if i is not None)
        yield doc, len(w), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


CONTAMINATION = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def test_benchmark_passages_equal_a_comparison_of_all_windows(spark, tables):
    folder = tables(DOCS, ITEMS)
    assert rows(contamination.find_contamination(spark, folder), *CONTAMINATION) == sorted(marked(DOCS, ITEMS))


@pytest.mark.parametrize("docs,items", [([], ITEMS), (DOCS, []), ([], [])])
def test_benchmark_passages_of_empty_tables(spark, tables, docs, items):
    assert rows(contamination.find_contamination(spark, tables(docs, items)), *CONTAMINATION) == sorted(marked(docs, items))


def test_benchmark_passages_of_stored_tables(spark):
    base = data_dir("odd")
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{base}/{name}.parquet").select(key, "text").collect()]
    expected = sorted(marked(read("documents", "doc_id"), read("benchmark", "item_id")))
    assert rows(contamination.find_contamination(spark, base), *CONTAMINATION) == expected


def test_spans_lie_in_the_original_text_and_blocks_change_nothing(spark, tables):
    folder = tables(DOCS, ITEMS)
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumnRenamed("source", "found").withColumnRenamed("lang", "key")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    one, many = (sorted((r["doc"]["doc_id"], r["doc"]["text"] or "", r["found"]) for r in
                        contamination.contaminated_spans(docs, "text", benchmark, size).collect()) for size in (1 << 20, 100))
    assert one == many
    for _, text, found in one:
        for s in found["spans"]:
            assert words(text[s["start"]:s["end"]]) == words(text)[s["first"]:s["last"] + 1]


def draw(docs, items, percent=25, least=20):
    """Weights, scores and ranks worked out one document at a time."""
    def features(text):
        w = words(text)
        return [zlib.crc32(f.encode()) % 10_000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]
    s = Counter(b for _, t in docs for b in features(t))
    t = Counter(b for _, text in items for b in features(text))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
    found = []
    for doc, text in docs:
        f = features(text)
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        found.append((doc, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words(text))))
    able = sorted((r for r in found if r[4] >= least), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[:percent * len(able) // 100])}
    return sorted((*r[:4], ranks.get(r[0], 0)) for r in found)


def drawn(df):
    return sorted((r["doc_id"], r["n_features"], r["weight"], r["score"], r["rank"] or 0) for r in df.collect())


@pytest.mark.parametrize("docs", [[], [(1, None)], [(i, f"{'alpha beta ' * (i % 19)} gamma {i % 7} " * 2) for i in range(300)] + [(900, None), (901, LONG)]])
def test_draws_equal_a_plain_version(spark, tables, docs):
    items = [(1, "alpha gamma 3 alpha"), (2, None)]
    assert drawn(importance.draw_like_benchmark(spark, tables(docs, items))) == draw(docs, items)


def test_the_cutoff_is_exact_with_few_keys_at_a_time_and_many_ties(spark):
    keys = [(i * 7919 % 50, i * 104729 % 13, i) for i in range(3000)]
    df = spark.createDataFrame(keys, ", ".join(f"{c} bigint" for c in importance.KEY)).repartition(7)
    for k in (1, 2, 700, 1499, 2999, 3000):
        assert importance.cutoff(df, k, few=20) == sorted(keys)[k - 1]
    assert importance.cutoff(df, 0) is None
    with pytest.raises(ValueError):
        importance.cutoff(df, 3001)


# Turns made up for the test: (conv_id, turn, role, text).
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 3, "assistant", "cut off"), (2, 4, "assistant", " \t\n"),
    (3, 0, "assistant", "First."), (3, 0, "assistant", "First."), (3, 5, "system", "Late."),
    (4, None, None, None), (4, None, "user", "No number."), (5, 2, "tool", "Result."), (6, 0, "system", "Alone."),
    (7, 0, "user", ""), *[(8, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000)],
    *[(9, i, "user", "The same words.") for i in range(1500)],
]


def plain_repair(chat):
    """Counts, cheapest edits and repaired lines of one conversation, by trying all edits from the end."""
    seen, faults = set(), []
    for _, role, text in chat:
        end = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    best = {s: (0, "") if s in (0, 3) else (99, "") for s in range(4)}
    add = lambda s: next(r for r in "ua" if r in NEXT[s])
    def inserted(best):
        for _ in range(4):
            best = {s: min(best[s], (best[NEXT[s][add(s)]][0] + 2, "I" + best[NEXT[s][add(s)]][1])) for s in best}
        return best
    best = inserted(best)
    for (_, role, _), fault in zip(reversed(chat), reversed(faults)):
        new = {}
        for s in best:
            options = [(3, "D", s)]
            if fault not in ("blank", "duplicate"):
                late = int(fault == "truncated")
                options.append((2 + late, "R", NEXT[s][add(s)]))
                if role[0] in NEXT[s]:
                    options.append((late, "K", NEXT[s][role[0]]))
            new[s] = min((p + best[t][0], n + best[t][1]) for p, n, t in options)
        best = inserted(new)
    cost, audit = best[0]
    state, lines, left = 0, [], iter(chat)
    for name in audit:
        role, text = {"u": "user", "a": "assistant"}[add(state)], ""
        if name != "I":
            _, own, text = next(left)
            role = own if name == "K" else role
        if name != "D":
            lines.append(f"{role}:{text}")
            state = NEXT[state][role[0]]
    turns = [t for t, _, _ in chat if t is not None]
    pairs = [a[1][0] + b[1][0] for a, b in zip(chat, chat[1:])]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_conversations_are_repaired_as_by_trying_all_edits(spark):
    columns = "conv_id bigint, turn bigint, role string, text string"
    chats = {}
    for conv, turn, role, text in CHATS:
        chats.setdefault(conv, []).append((turn, role or " ", text or " "))
    turns = spark.createDataFrame(CHATS, columns).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*chats, 77]], "conv_id bigint")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    expected = {c: plain_repair(sorted(chats[c], key=lambda r: (-1 if r[0] is None else r[0], r[1]))) for c in chats}
    assert {c: got[c] for c in chats} == expected
    assert got[77] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair_report(turns.limit(0), ids.limit(0)).count() == 0
