"""Token counts under a unigram model, by dynamic programming over a trie of words.

The best split of a word into pieces depends on its prefixes' best splits.
Words that are sorted walk their trie in depth-first order: a word keeps the
scores of the prefix that it shares with the word before, and computes the
rest.  Each word's count is kept and looked up wherever the word recurs.
"""

from __future__ import annotations

import functools
import math
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.tables import read_documents
from callsift.llm.words import SPACES, utf8

PIECES = "piece_bpe_32k.model"
#: Words whose counts a Python worker remembers; when full, it starts anew.
MOST_WORDS = 1_000_000
#: Mark of a word's start in the vocabulary.
START = "▁"


def piece_scores(path: str) -> dict[str, float]:
    """The pieces of a sentencepiece model with log probabilities.

    The file ranks pieces by the order in which they were merged, which
    follows their frequency; by Zipf's law a piece of rank r has a probability
    in proportion to 1 / (r + 2.7).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    order = sorted(usable, key=lambda i: -model.get_score(i))
    total = math.log(sum(1 / (r + 2.7) for r in range(len(order))))
    return {model.id_to_piece(i): -math.log(r + 2.7) - total for r, i in enumerate(order)}


class WordCounts(dict):
    """Tokens of the words met so far, each with its mark of a start."""

    def __init__(self, scores: dict[str, float], most: int = MOST_WORDS):
        super().__init__()
        self.scores, self.most = scores, most
        self.longest = max(map(len, scores), default=1)
        #: A character that no piece covers is written as its UTF-8 bytes, each a token below any piece.
        self.byte = min(scores.values(), default=0.0) - 10.0

    def learn(self, words: set[str]) -> None:
        """Add the words' counts, computing each shared prefix once."""
        if len(self) + len(words) > self.most:
            self.clear()
        score, longest = self.scores.get, self.longest
        best, count, last = [0.0], [0], ""
        for word in sorted(words):
            shared = len(os.path.commonprefix((last, word)))
            del best[shared + 1:], count[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                top, n = -math.inf, 0
                for start in range(max(0, end - longest), end):
                    own = score(word[start:end])
                    if own is not None and best[start] + own > top:
                        top, n = best[start] + own, count[start] + 1
                if word[end - 1] not in self.scores:
                    size = len(word[end - 1].encode())
                    if best[end - 1] + size * self.byte > top:
                        top, n = best[end - 1] + size * self.byte, count[end - 1] + size
                best.append(top)
                count.append(n)
            self[word], last = count[-1], word

    def count(self, texts: list[bytes]) -> list[int]:
        """Tokens of each text; words are runs of characters other than ASCII white space."""
        out = []
        for at in range(0, len(texts), 256):
            words = [[START + w.decode() for w in t.split()] for t in texts[at:at + 256]]
            new = set().union(*words).difference(self)
            if new:
                if len(self) + len(new) > self.most:
                    self.clear()
                    new = set().union(*words)
                self.learn(new)
            out += [sum(map(self.__getitem__, w)) for w in words]
        return out


@functools.lru_cache(2)
def _counts(scores: tuple) -> WordCounts:
    return WordCounts(dict(scores))


def token_count(text: Column, scores: dict[str, float]) -> Column:
    """Tokens of each text under the pieces' log probabilities; a null text has none."""
    listed = tuple(scores.items())

    @F.arrow_udf("bigint")
    def count(texts):
        import pyarrow as pa

        return pa.array(_counts(listed).count(utf8(texts)), pa.int64())

    return count(text)


def count_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token count under the unigram model."""
    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    return read_documents(spark, base_dir).select("doc_id", "source", token_count(F.col("text"), scores).alias("n_tokens"))
