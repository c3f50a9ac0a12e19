"""BPE encoding and decoding by fragments between certain cuts.

A pair of bytes that no vocabulary token contains can't end up in one token,
so a text may be cut between them.  The fragments are encoded each on its own
and the ids are joined.  As most fragments recur, a task encodes each once and
looks it up afterwards.  The results equal the ``tokenizers`` library's own.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.llm.tables import read_documents
from callsift.llm.words import utf8

BYTE_VOCABULARY = "byte_bpe_50k.json"
#: Fragments that a Python worker remembers, about 200 bytes each; when full, it starts anew.
MOST_FRAGMENTS = 1_000_000
#: Fragments looked up at a time, so that a long text needs no list of all of them.
_AT_ONCE = 1 << 16
#: The split pattern of byte-level BPE.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts up to U+024F, where every version of Unicode has the same letters and numbers.
_LATIN = re.compile(rb"[\x00-\x7F\xC2-\xC9\x80-\xBF]*")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file; the folder may default to the one in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary files of byte-level BPE."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Fragments(dict):
    """The ids, as little-endian 32-bit numbers, of the fragments met so far."""

    def __init__(self, encode, most: int = MOST_FRAGMENTS):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, fragment: bytes) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self[fragment] = np.array(self.encode(fragment), "<u4").tobytes()
        return ids


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary in the ``tokenizers`` library's JSON format."""

    def __init__(self, text: str):
        import tiktoken
        from tokenizers import Tokenizer

        spec, letters = json.loads(text), byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.special = [t["content"].encode() for t in spec["added_tokens"]]
        self.tokens = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, i in vocab.items():
            if token.encode() not in self.special:
                self.tokens[i] = as_bytes(token)
        for t in spec["added_tokens"]:
            self.tokens[t["id"]] = t["content"].encode()
        self.library = Tokenizer.from_str(text)
        self.library.no_truncation()
        self.library.no_padding()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        order = [c for c in letters] + ["".join(m) for m in merges]
        ranks = {as_bytes(t): r for r, t in reversed(list(enumerate(order)))}
        self.by_rank = np.array([vocab[t] for t in order], np.uint32)
        self.fast = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.certain = self._certain_cuts()
        self.fragments = Fragments(self._encode)

    def _certain_cuts(self) -> np.ndarray:
        """For each pair of bytes, first * 256 + second, whether a text is cut between them.

        Besides the pairs within tokens, cuts must keep the split pattern's
        matches: none after white space, whose match depends on what follows,
        none before an apostrophe and none within a character.
        """
        cut = np.ones((256, 256), bool)
        for token in self.tokens:
            b = np.frombuffer(token, np.uint8)
            cut[b[:-1], b[1:]] = False
        last_of_spaces = {chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()}
        cut[list(last_of_spaces | {0x1C, 0x1D, 0x1E, 0x1F})] = False
        cut[:, ord("'")] = False
        cut[:, 0x80:0xC0] = False
        return cut.ravel()

    def _encode(self, fragment: bytes):
        if _LATIN.fullmatch(fragment) and not any(s in fragment for s in self.special):
            return self.by_rank[self.fast.encode_ordinary(fragment.decode())]
        return self.library.encode(fragment.decode(), add_special_tokens=False).ids

    def encode(self, text: bytes) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        b = np.frombuffer(text, np.uint8)
        if not len(b):
            return b""
        cuts = np.flatnonzero(self.certain[b[:-1].astype(np.uint16) * np.uint16(256) + b[1:]]) + 1
        cuts = [0, *cuts.tolist(), len(b)]
        found = self.fragments.__getitem__
        return b"".join(
            b"".join([found(text[i:j]) for i, j in zip(cuts[k:k + _AT_ONCE], cuts[k + 1:k + 1 + _AT_ONCE])])
            for k in range(0, len(cuts) - 1, _AT_ONCE))

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
        token = self.tokens.__getitem__
        return b"".join(b"".join(map(token, ids[k:k + _AT_ONCE].tolist()))
                        for k in range(0, len(ids), _AT_ONCE)).decode("utf-8", "replace")


@functools.lru_cache(2)
def byte_bpe(text: str) -> ByteBpe:
    return ByteBpe(text)


def id_lists(encoded: list[bytes]):
    """An Arrow array of id lists."""
    import pyarrow as pa

    ends = np.cumsum([0, *(len(x) // 4 for x in encoded)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encoded(text: Column, vocab: str) -> Column:
    """``array<int>``: the ids of each text; a null is encoded as an empty text."""
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts):
        return id_lists([byte_bpe(vocab).encode(t) for t in utf8(texts)])

    return encode(text)


def decoded(ids: Column, vocab: str) -> Column:
    """The text of each id list; a null list gives an empty text."""
    @F.arrow_udf(T.StringType())
    def decode(lists):
        import pyarrow as pa

        none = np.zeros(0, np.int32)
        return pa.array([byte_bpe(vocab).decode(x.values.to_numpy() if x.is_valid else none) for x in lists],
                        pa.string())

    return decode(ids)


def encoded_and_decoded(text: Column, vocab: str) -> Column:
    """``struct<ids, text>``: the ids and what they decode to, in one pass over the texts."""
    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def round_trip(texts):
        import pyarrow as pa

        bpe = byte_bpe(vocab)
        ids = [bpe.encode(t) for t in utf8(texts)]
        back = pa.array([bpe.decode(np.frombuffer(x, "<u4")) for x in ids], pa.string())
        return pa.StructArray.from_arrays([id_lists(ids), back], names=["ids", "text"])

    return round_trip(text)


def encode_and_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document, the number of its ids, and digests of the ids and of the text they decode to."""
    vocab = vocabulary(BYTE_VOCABULARY)
    coded = read_documents(spark, base_dir).select("doc_id", encoded_and_decoded(F.col("text"), vocab).alias("coded"))
    ids = F.array_join(F.col("coded.ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("coded.ids").cast("bigint").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("coded.text", 256).alias("decoded_sha256"))
