"""Quality rules, licences, sharding, mixing and the whole pipeline."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from callsift.llm import licenses, mixing, quality, sharding
from callsift.llm.license_notices import NOTICES, templates
from tests.llm.conftest import COLUMNS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str) -> dict:
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    again = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(again)}


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab  \n\té# \x0b\x1c"), max_size=60), max_size=5))
def test_measures_equal_a_plain_count(texts):
    got = quality.measure_texts([t.encode() for t in texts])
    assert [{m: int(got[m][i]) for m in quality.MEASURES} for i in range(len(texts))] == [plain_measures(t) for t in texts]


def good(draw, n=40):
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))


def test_hosts_are_judged_with_their_documents(spark, documents):
    draw = random.Random(1)
    rows = [(i, good(draw), f"clean{i % 4}") for i in range(200)]
    rows += [(1000 + i, "too short" if i < 90 else good(draw), "spam") for i in range(100)]
    rows += [(2000, "short", "tiny"), (2001, good(draw), "tiny"), (2002, None, None), (2003, "", None), (2004, "# " * 5 + good(draw), "clean0")]
    got = {r["doc_id"]: r for r in quality.judge_documents(spark, documents(rows)).collect()}
    assert len(got) == len(rows) and all(got[i]["kept"] for i in range(200))
    assert not any(got[1000 + i]["kept"] for i in range(100)) and not got[1099]["base_failed"]
    assert got[2001]["kept"], "one bad document must not condemn a small host"
    assert got[2002]["base_failed"] and got[2003]["base_failed"] and not got[2004]["kept"]
    assert quality.judge_documents(spark, documents([])).count() == 0


def test_notices_are_found_in_place(spark, documents):
    draw = random.Random(2)
    mit = NOTICES["MIT"].split()
    edited = mit[:60] + ["changed"] + mit[61:]
    rows = [(1, f"{good(draw)}\nReleased under the MIT License.\n{good(draw)}", "s"), (2, good(draw, 300), "s"),
            (3, good(draw, 77) + " " + " ".join(edited) + " " + good(draw, 50), "s"), (4, " ".join(mit[:40]), "s"), (5, None, "s"),
            (6, "Licensed under the GNU General Public License, version 2", "s"), (7, "", "s"), (8, " ".join(mit), "s"), (9, good(draw, 7), "s")]
    got = licenses.scan_licenses(spark, documents(rows, parts=1)).collect()
    assert sorted((r["doc_id"], r["license"], r["first_word"], r["last_word"]) for r in got) == [
        (1, "MIT", 40, 44), (3, "MIT", 77, 76 + len(mit)), (6, "GPL-2.0", 0, 8), (8, "MIT", 0, len(mit) - 1)]
    assert licenses.scan_licenses(spark, documents([])).count() == 0


def test_each_notice_is_found_under_its_own_licence():
    found = licenses.Templates(tuple(templates())).find([f"Some words before. {t} And after.".encode() for t in NOTICES.values()])
    assert [[m["license"] for m in ms] for ms in found] == [[name] for name in NOTICES]
    assert {"BSD-2-Clause", "BSD-3-Clause", "AGPL-3.0", "LGPL-2.1", "LGPL-3.0"} <= NOTICES.keys()
    program = NOTICES["LGPL-3.0"].replace("This library", "This program")
    assert [m["license"] for m in licenses.Templates(tuple(templates())).find([program.encode()])[0]] == ["LGPL-3.0"]


@pytest.mark.parametrize("above, mark, below", [("/*", " * ", " */"), ("", "# ", ""), ("", "// ", "//"), ("", "//", ""), ("<!--", "", "-->")])
def test_notices_in_comments_are_found(above, mark, below):
    known = licenses.Templates(tuple(templates()))
    for name, notice in NOTICES.items():
        words = notice.split()
        lines = [mark + " ".join(words[i:i + 9]) for i in range(0, len(words), 9)]
        text = "\n".join(["int before = 1;", above, *lines, below, "int after = 2;"])
        found, = known.find([text.encode()])
        assert [m["license"] for m in found] == [name]
        inside = text.split()[found[0]["first_word"]:found[0]["last_word"] + 1]
        assert [w.strip("/") for w in (inside[0], inside[-1])] == [words[0], words[-1].strip("/")]


def test_three_clauses_are_told_from_two_whoever_the_owner_is():
    known = licenses.Templates(tuple(templates()))
    # Invented owners.
    for owner in ("Example Inc.", "the University of Nowhere", "Some Person"):
        text = NOTICES["BSD-3-Clause"].replace("the copyright holder", owner)
        assert [m["license"] for m in known.find([text.encode()])[0]] == ["BSD-3-Clause"]
    warranty = NOTICES["BSD-2-Clause"] + " This software is provided by the copyright holders and contributors as is."
    assert [m["license"] for m in known.find([warranty.encode()])[0]] == ["BSD-2-Clause"]


def test_matches_equal_a_scan_of_every_stretch():
    """Whether a text holds a notice, against a plain count of its shingles in every stretch of the text."""
    draw = random.Random(5)
    names = ("MIT", "ISC", "MPL-2.0")
    known = licenses.Templates(tuple((n, NOTICES[n]) for n in names))
    plain = lambda t: [re.sub(r"[.,;:()\"']", "", w).lower() for w in t.split()]
    runs = lambda ws: [tuple(ws[i:i + 5]) for i in range(len(ws) - 4)]
    texts, want = [], []
    for _ in range(150):
        words = NOTICES[draw.choice(names)].split()
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = "edited"
        texts.append(" ".join([good(draw, draw.randint(0, 90)), *words[draw.randint(0, 6):], good(draw, draw.randint(0, 90))]))
        held = set()
        for n in names:
            own, all_ = set(runs(plain(NOTICES[n]))), runs(plain(texts[-1]))
            width = len(own) * 5 // 4 + 1
            if any(len(own & set(all_[i:i + width])) >= 0.8 * len(own) for i in range(len(all_))):
                held.add(n)
        want.append(held)
    assert 30 < sum(map(bool, want)) < 150
    assert [{m["license"] for m in found} for found in known.find([t.encode() for t in texts])] == want


def test_a_new_shard_takes_records_only_into_itself(spark, documents):
    rows = [(i, "é" * (i % 7), "s") for i in range(4000)] + [(5, None, None)] * 300 + [(None, "x", "s")]
    got = sharding.assign_shards(spark, documents(rows)).collect()
    assert len(got) == len(rows) and all(r["grown_shard"] in (r["shard"], 40) for r in got)
    assert 40 < sum(r["grown_shard"] == 40 for r in got) < 160
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 40 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r["size"] for r in got if r["doc_id"] == 6} == {16 + 12}
    assert sharding.assign_shards(spark, documents([])).count() == 0


def test_shards_fill_by_weight(spark):
    from pyspark.sql import functions as F
    counts = {r["s"]: r["count"] for r in spark.range(20_000).groupBy(sharding.best_shard(F.col("id"), [1, 0, 3]).alias("s")).count().collect()}
    assert set(counts) == {0, 2} and 0.23 < counts[0] / 20_000 < 0.27
    with pytest.raises(ValueError):
        sharding.best_shard(F.col("id"), [0.0])


def plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full, left = set(), float(sum(sizes.values()))
    while True:
        open_ = [s for s in order if s not in full]
        share = left / max(1, sum(weight[s] for s in open_))
        over = [s for s in open_ if weight[s] * share > 3 * sizes[s]]
        if not over:
            return {s: 3.0 * sizes[s] if s in full else weight[s] * share for s in order}
        full |= set(over)
        left = float(sum(sizes.values())) - sum(3 * sizes[s] for s in full)


def test_sources_meet_their_targets(spark, documents):
    draw = random.Random(3)
    counts = {"a": 3000, "b": 1500, "ä": 40, "Z": 900, None: 10, "empty": 2}
    rows = [(len(s or "") * 10_000 + i, "" if s == "empty" else "w " * draw.randint(1, 9), s) for s, n in counts.items() for i in range(n)]
    rows.append((1, None, "a"))
    folder = documents(rows)
    got = mixing.mix_documents(spark, folder).collect()
    sizes, by_size = Counter(), {}
    for _, t, s in rows:
        sizes[s] += len((t or "").split())
    want = plain_targets(sizes)
    assert len(got) == len(rows)
    taken = Counter()
    for r in got:
        taken[r["source_size"]] += r["taken"]
        by_size[r["source_size"]] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    for s, n in sizes.items():
        assert by_size[n] == pytest.approx(want[s])
        assert taken[n] == pytest.approx(want[s], rel=0.1, abs=20)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_documents(spark, folder).collect()))
    assert mixing.mix_documents(spark, documents([])).count() == 0


def test_a_few_long_documents_do_not_spoil_a_total(spark, documents):
    draw = random.Random(9)
    rows = [(i, "w " * (8000 if i % 50 == 0 else draw.randint(1, 400)), "abcdef"[i % 6]) for i in range(1800)]
    taken, target = Counter(), {}
    for r in mixing.mix_documents(spark, documents(rows)).collect():
        source = rows[r["doc_id"]][2]
        taken[source] += r["taken"]
        target[source] = r["target"]
        assert r["taken"] in [r["size"] * n for n in (int(r["target"] / r["source_size"]), int(r["target"] / r["source_size"]) + 1)]
    # No total is further from its target than half the longest document.
    assert all(abs(taken[s] - target[s]) <= 4000 for s in target)
    assert sum(abs(taken[s] - target[s]) for s in target) < 0.02 * sum(target.values())


def test_pipeline_runs_on_odd_tables_with_clashing_columns(spark, documents):
    draw = random.Random(4)
    text = good(draw, 80)
    rows = [(i, good(draw, 60), "s" if i % 3 else None) for i in range(60)] + [(100, text, "t"), (101, text, "t"), (102, None, "t"),
                                                                              (103, "", None), (None, good(draw), None), (5, "bad", "s")]
    own = "key string, doc string, size string, kept string, host string, source_size string, token_ids string, runs string"
    folder = documents(rows, f"{COLUMNS}, {own}")
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == [c.split()[0] for c in f"{COLUMNS}, {own}".split(", ")] + ["token_ids_"]
    found = got.collect()
    assert found and all(r["key"] == f"own {r['doc_id']}" for r in found)
    assert not {102, 103} & {r["doc_id"] for r in found}
    assert corpus_pipeline.run(spark, documents([])).count() == 0
