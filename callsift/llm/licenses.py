"""Licence notices in texts, found by MinHash over overlapping windows.

Both texts and templates are seen through windows of a few sizes that overlap by
three quarters.  A window whose minimum under one of the hash functions equals a
template's nominates that template for the text; the share of its shingles that
stand together in the text decides.

Marks that begin the lines of a comment are no words of a notice.  A notice that
includes another one, as that of three clauses includes that of two, is told by
what only it has, so the names of owners in it may differ.
"""

from __future__ import annotations

import functools
import re
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.license_notices import templates
from callsift.llm.tables import read_documents
from callsift.llm.words import Words, mix, portions, shingles, split_words, utf8

SHINGLE_WORDS, CONTAINMENT = 5, 0.8
#: Window sizes in shingles; a template is seen through the largest that it fills.
SIZES = (8, 64)
#: Each hash function is a band of one row.  A copy with 0.8 of a template's shingles
#: has a window with a similarity of 0.5 or more to one of the template's, which all
#: 16 bands miss with a probability of 2 ** -16 at most.
BANDS = 16
_FACTORS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)
_LOWER = bytes(range(256)).translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))
_DROPPED = b".,;:()\"'"


#: What begins a line of a comment in common programming languages.
_MARK = rb"\n[ \t]*(?:/\*+|\*+/?|//+!?|#+|--+|;+|%+|<!--)"
_LONE_MARK, _JOINED_MARK = re.compile(_MARK + rb"(?=\s)"), re.compile(_MARK)
_NO_WORD = b"\0"


def notice_words(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    """Words in lower case, without punctuation and comment marks, and the place of each among its text's words.

    A mark that stands alone is a word of the text, so it counts for the places.
    """
    plain = []
    for t in texts:
        t = _LONE_MARK.sub(b"\n" + _NO_WORD, b"\n" + t + b"\n")
        plain.append(_JOINED_MARK.sub(b"\n", t).translate(_LOWER, _DROPPED))
    words = split_words(plain)
    place = np.arange(len(words.hashes)) - (np.cumsum(words.counts) - words.counts)[words.text]
    real = words.hashes != split_words([_NO_WORD]).hashes[0]
    return replace(words, hashes=words.hashes[real], text=words.text[real], starts=words.starts[real], ends=words.ends[real]), place[real]


def window_minima(hashes: np.ndarray, size: int, factor: np.uint64) -> np.ndarray:
    """The least hash in each window of ``size`` shingles; windows start a quarter of ``size`` apart."""
    step = size // 4
    blocks = np.minimum.reduceat(hashes * factor, np.arange(0, len(hashes), step))
    if len(blocks) < 4:
        return blocks[:1] if len(blocks) < 2 else np.array([blocks.min()])
    return np.minimum(np.minimum(blocks[:-3], blocks[1:-2]), np.minimum(blocks[2:-1], blocks[3:]))


class Templates:
    """The templates' shingles, and which of them each window's minimum or single shingle belongs to."""

    def __init__(self, texts: tuple[tuple[str, str], ...]):
        self.names, self.sets = [], []
        found = {(size, band): [] for size in SIZES for band in range(BANDS)} | {(1, 0): []}
        for name, text in texts:
            hashes = shingles(notice_words([text.encode()])[0], SHINGLE_WORDS, short=False)[0]
            if not len(hashes):
                raise ValueError(f"a template of {name} has fewer than {SHINGLE_WORDS} words")
            of = len(self.names)
            self.names.append(name)
            self.sets.append(np.unique(hashes))
            size = max([1, *(s for s in SIZES if s <= len(hashes))])
            if size == 1:
                found[1, 0] += [(h, of) for h in hashes]
            else:
                for band in range(BANDS):
                    for shift in range(size // 4):
                        found[size, band] += [(h, of) for h in window_minima(hashes[shift:], size, _FACTORS[band])]
        # What a template has besides all those that it includes.
        self.own = []
        for x in self.sets:
            included = [y for y in self.sets if len(y) < len(x) and np.isin(y, x).all()]
            self.own.append(np.setdiff1d(x, np.concatenate(included)) if included else x[:0])
        self.index = {}
        for k, pairs in found.items():
            pairs = sorted(set(pairs))
            self.index[k] = (np.array([p[0] for p in pairs], np.uint64), np.array([p[1] for p in pairs], np.int64))

    def _lookup(self, k: tuple[int, int], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``values`` in the index, and the templates there."""
        known, of = self.index[k]
        if not len(known):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        low = np.searchsorted(known, values)
        hit = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == values)
        many = np.searchsorted(known, values[hit], side="right") - low[hit]
        at = np.repeat(low[hit], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return np.repeat(hit, many), of[at]

    def find(self, texts: list[bytes]) -> list[list[dict]]:
        """Matches of each text: licence, first and last word, and containment."""
        out = [[] for _ in texts]
        words, place = notice_words(texts)
        hashes, text, first = shingles(words, SHINGLE_WORDS, short=False)
        if not len(hashes):
            return out
        nominated = [(text[at], of) for at, of in [self._lookup((1, 0), hashes)]]
        for size in SIZES:
            for band in range(BANDS):
                at, of = self._lookup((size, band), window_minima(hashes, size, _FACTORS[band]))
                ends = np.minimum(at * (size // 4) + size, len(hashes)) - 1
                # A window may reach over the end of a text into the next ones.
                for a, b, t in zip(text[at * (size // 4)].tolist(), text[ends].tolist(), of.tolist()):
                    nominated.append((np.arange(a, b + 1), np.full(b - a + 1, t)))
        pairs = np.unique(np.stack([np.concatenate(x) for x in zip(*nominated)]), axis=1).T
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        for i, of in pairs.tolist():
            own = slice(bounds[i], bounds[i + 1])
            out[i] += self._matches(hashes[own], place[first[own]], place[first[own] + SHINGLE_WORDS - 1], of)
        return [self._best(found) for found in out]

    def _matches(self, hashes: np.ndarray, first: np.ndarray, last: np.ndarray, of: int) -> list[tuple[float, dict]]:
        """Stretches of a text, a quarter longer than the template at most, that hold enough of it; and how complete each is.

        A template that includes others counts as complete with more than half of what only it has.
        """
        own, found, at = self.sets[of], [], 0
        places = np.flatnonzero(np.isin(hashes, own))
        while at < len(places):
            upto = np.searchsorted(places, places[at] + len(own) * 5 // 4 + 1)
            held = np.unique(hashes[places[at:upto]])
            share = len(held) / len(own)
            if share >= CONTAINMENT:
                complete = 2 * np.isin(self.own[of], held).sum() > len(self.own[of])
                found.append((1.0 if complete else share, {
                    "license": self.names[of], "first_word": int(first[places[at]]),
                    "last_word": int(last[places[upto - 1]]), "containment": share}))
                at = upto
            else:
                at += 1
        return found

    @staticmethod
    def _best(found: list[tuple[float, dict]]) -> list[dict]:
        """Of matches that overlap, the longest among the most complete."""
        kept = []
        for _, m in sorted(found, key=lambda x: (-x[0], x[1]["first_word"] - x[1]["last_word"], x[1]["first_word"], x[1]["license"])):
            if all(m["last_word"] < k["first_word"] or m["first_word"] > k["last_word"] for k in kept):
                kept.append(m)
        return sorted(kept, key=lambda m: m["first_word"])


@functools.lru_cache(2)
def _prepared(texts: tuple[tuple[str, str], ...]) -> Templates:
    return Templates(texts)


def license_matches(text: Column, texts: list[tuple[str, str]]) -> Column:
    """An array of matches for each text; a null text has none."""
    listed = tuple(texts)

    @F.arrow_udf("array<struct<license:string,first_word:bigint,last_word:bigint,containment:double>>")
    def find(column):
        import pyarrow as pa

        match = pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                           ("containment", pa.float64())])
        return pa.array([m for some in portions(utf8(column)) for m in _prepared(listed).find(some)], pa.list_(match))

    return find(text)


def scan_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """A row for each licence notice in a document, with its place in words and how much of the template is there."""
    found = license_matches(F.col("text"), templates())
    return read_documents(spark, base_dir).select("doc_id", F.explode(found).alias("m")).select("doc_id", "m.*")
