"""Encoders against the tokenizers library, the file format and the token counts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callsift.llm import bpe, token_counts, token_files

ODD = ["", " ", "\n\n", "a  b\n\nc \n", "can't 'S 's''s !'s x'sx", "Ünïcode ß ñandú 日本語 текст 123 ½²", "<|endoftext|>a<|endoftext|>",
       "x<|endoftext|", "  x   y\u0085\u0085z", "🙂🙃 é ́ İ Σ ΟΔΟΣ", "a\x00b W WW wW\x1c\x1cx", "aaaaaaaaaa" * 50,
       "#$%&''\"\"..,,--==" * 3, "\r\n\r\nx\t\ty", "1234567890 12 3"]


@pytest.fixture(scope="module")
def coders():
    made = []
    for name, kind in ((bpe.BYTE_VOCABULARY, bpe.ByteBpe), (token_files.WORD_VOCABULARY, token_files.WordBpe)):
        text = bpe.vocabulary(name)
        made.append((kind(text), Tokenizer.from_str(text)))
    return made


def ids(coder, text: str) -> list[int]:
    return np.frombuffer(coder.encode(text.encode()), "<u4").tolist()


def test_odd_texts_encode_as_in_the_library(coders):
    for coder, library in coders:
        for text in ODD + [" ".join(ODD)]:
            assert ids(coder, text) == library.encode(text, add_special_tokens=False).ids, repr(text)


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("'sdtlmrev  \n\t.,!<|>aAbW0 é")), max_size=40))
def test_any_text_encodes_as_in_the_library(coders, text):
    for coder, library in coders:
        assert ids(coder, text) == library.encode(text, add_special_tokens=False).ids


def test_any_ids_decode_as_in_the_library(coders):
    coder, library = coders[0]
    draw = random.Random(5)
    for _ in range(300):
        some = [draw.randrange(50_257) for _ in range(draw.randrange(12))]
        assert coder.decode(np.array(some, np.uint32)) == library.decode(some, skip_special_tokens=False)


def test_full_memory_changes_no_result(coders):
    text = " ".join(f"word{i % 13}x{i}" for i in range(500))
    for coder, library in coders:
        most, coder.fragments.most = coder.fragments.most, 7
        assert ids(coder, text) == library.encode(text, add_special_tokens=False).ids
        coder.fragments.most = most


def test_documents_encode_and_decode(spark, documents, coders):
    rows = [(i, t, "a") for i, t in enumerate(ODD)] + [(99, None, None), (None, "null id", "a"), (0, ODD[0], "a")]
    library = coders[0][1]
    got = sorted(map(tuple, bpe.encode_and_decode(spark, documents(rows)).collect()), key=repr)
    want = []
    for i, t, _ in rows:
        own = library.encode(t or "", add_special_tokens=False).ids
        back = library.decode(own, skip_special_tokens=False)
        want.append((i, len(own), hashlib.sha256(",".join(map(str, own)).encode()).hexdigest(),
                     hashlib.sha256(back.encode()).hexdigest()))
    assert got == sorted(want, key=repr)
    assert bpe.encode_and_decode(spark, documents([])).count() == 0


def test_ids_decode_in_a_column(spark):
    df = spark.createDataFrame([("héllo wörld",), ("",), (None,)], "text string")
    vocab = bpe.vocabulary(bpe.BYTE_VOCABULARY)
    from pyspark.sql import functions as F
    back = df.select(bpe.decoded(bpe.encoded(F.col("text"), vocab), vocab).alias("t")).collect()
    assert [r["t"] for r in back] == ["héllo wörld", "", ""]


def test_token_files_hold_every_document_in_order(spark, documents, coders):
    draw = random.Random(3)
    rows = [(draw.randrange(200), " ".join(draw.choices(["alpha", "Beta,", "c3", "δέλτα"], k=draw.randrange(60))), "a")
            for _ in range(300)] + [(7, None, "a"), (None, "no id", "a"), (8, "long " * 50_000, "a")]
    got = token_files.write_and_read_tokens(spark, documents(rows)).collect()
    assert len(got) == len(rows)
    got.sort(key=lambda r: r["start"])
    assert [r["doc_id"] is not None for r in got] == [False] + [True] * (len(rows) - 1)
    assert [r["doc_id"] for r in got[1:]] == sorted(r["doc_id"] for r in got[1:])
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1].tolist()]
    library = coders[1][1]
    crc = lambda t: zlib.crc32(np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
    assert sorted(((r["doc_id"], r["ids_crc32"]) for r in got), key=repr) == sorted(((i, crc(t)) for i, t, _ in rows), key=repr)
    assert token_files.write_and_read_tokens(spark, documents([])).count() == 0


def test_readers_fetch_single_frames_and_notice_damage(spark, documents, tmp_path):
    import zstandard
    from pyarrow import fs

    folder = f"file://{tmp_path}/tokens"
    docs = spark.read.parquet(documents([(i, f"document number {i}", "a") for i in range(50)]) + "/documents.parquet")
    frames = token_files.write_token_files(docs, folder, bpe.vocabulary(token_files.WORD_VOCABULARY), frame_bytes=64)
    assert frames.count() > 5
    wanted = token_files.with_starts(frames).filter("first_id <= 20 and last_id >= 20")
    some = token_files.read_token_files(wanted, folder).collect()
    assert 20 in [r["doc_id"] for r in some] and len(some) < 15
    name = f"{tmp_path}/tokens/" + frames.first()["file"]
    raw = open(name, "rb").read()
    assert struct.unpack("<I", raw[-4:])[0] == 0x8F92EAB1
    table = token_files.read_seek_table(fs.LocalFileSystem().open_input_file(name))
    offset, size, checksum = table[-1]
    damaged = bytearray(raw)
    damaged[offset + size - 6] ^= 1
    copy = tmp_path / "damaged.zst"
    copy.write_bytes(damaged)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        token_files.read_frame(fs.LocalFileSystem().open_input_file(str(copy)), offset, size, checksum)


def most_likely_split(word: str, scores: dict, byte: float) -> tuple[float, int]:
    """Every split of a short word, tried one by one."""
    if not word:
        return 0.0, 0
    best = (-math.inf, 0)
    for n in range(1, len(word) + 1):
        own = [(scores[word[:n]], 1)] if word[:n] in scores else []
        if n == 1 and not own:
            own = [(byte * len(word[0].encode()), len(word[0].encode()))]
        for s, k in own:
            rest = most_likely_split(word[n:], scores, byte)
            best = max(best, (s + rest[0], k + rest[1]), key=lambda x: x[0])
    return best


def test_counts_equal_those_of_the_best_split():
    draw = random.Random(1)
    scores = {"".join(draw.choices("abc▁", k=draw.randint(1, 4))): -draw.random() * 9 for _ in range(40)}
    counts = token_counts.WordCounts(scores, most=50)
    words = ["".join(draw.choices("abcdé", k=draw.randint(1, 7))) for _ in range(400)]
    want = [most_likely_split("▁" + w, scores, counts.byte)[1] for w in words]
    assert [counts.count([w.encode()])[0] for w in words] == want
    assert counts.count([" ".join(words).encode(), b"", b" \n "]) == [sum(want), 0, 0]


def test_counts_equal_the_library_on_real_pieces(spark, documents):
    from tokenizers.models import Unigram

    scores = token_counts.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.PIECES))
    model = Unigram([("<unk>", -100.0), *scores.items()], 0, False)
    text = "The quick brown fox jumps over unbelievably lazy dogs while reconsidering internationalisation"
    counts = token_counts.WordCounts(scores)
    for word in text.split():
        assert counts.count([word.encode()]) == [len(model.tokenize("▁" + word))]
    rows = [(1, text, "a"), (2, None, None), (3, "", "a"), (1, text, "a")]
    got = {(r["doc_id"], r["n_tokens"]) for r in token_counts.count_tokens(spark, documents(rows)).collect()}
    assert got == {(1, counts.count([text.encode()])[0]), (2, 0), (3, 0)}
