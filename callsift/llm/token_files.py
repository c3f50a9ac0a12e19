"""Token ids in binary files of independent zstandard frames with a seek table at the end.

A frame holds whole documents: their number, ids, token counts and tokens, all
little-endian.  zstandard checks each frame's content by a checksum, which the
seek table repeats.  The table follows the format of seekable zstandard files,
so a reader fetches and decompresses only the frames that it needs.
"""

from __future__ import annotations

import functools
import json
import re
import struct
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.llm.bpe import Fragments, byte_letters, vocabulary
from callsift.llm.tables import keyed_rows, read_documents, stored
from callsift.llm.words import utf8
from callsift.session import new_work_dir

WORD_VOCABULARY = "word_bpe_49k.json"
END = 1
#: Bytes of tokens after which a frame is closed.
FRAME_BYTES = 1 << 20
_TABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAMES = "file string, part int, frame int, offset bigint, bytes bigint, n_docs bigint, n_tokens bigint, first_id bigint, last_id bigint"

_LETTER, _NUMBER = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾"
_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^\s{_LETTER}{_NUMBER}]+")
_LATIN = re.compile(r"[!-~¡-ÿ]+")


class WordBpe:
    """Encoder for a lower-casing BPE vocabulary with word ends, which drops white space.

    No token reaches across white space, so that each run of other characters
    is encoded on its own, once.  In the ranks below, ``W`` marks the end of a
    word: text in lower case has no such letter.
    """

    def __init__(self, text: str):
        import tiktoken
        from tokenizers import Tokenizer

        spec, letters = json.loads(text), byte_letters()
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.library = Tokenizer.from_str(text)
        self.library.no_truncation()
        self.library.no_padding()

        def as_bytes(token: str) -> bytes:
            own = token.removesuffix(end)
            return bytes(letters[c] for c in own) + b"W" * (own != token)

        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        order = [*letters, *(c + end for c in letters), *("".join(m) for m in merges)]
        ranks = {as_bytes(t): r for r, t in reversed(list(enumerate(order)))}
        self.by_rank = np.array([vocab[t] for t in order], np.uint32)
        self.fast = tiktoken.Encoding("words", pat_str="[^W]*W", mergeable_ranks=ranks, special_tokens={})
        self.fragments = Fragments(self._encode)

    def _encode(self, fragment: bytes):
        text = fragment.decode()
        if _LATIN.fullmatch(text) and not any(s in text for s in self.special):
            pieces = _PIECES.findall(text.lower())
            return self.by_rank[self.fast.encode_ordinary("W".join([*pieces, ""]))]
        return self.library.encode(text, add_special_tokens=False).ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.fragments.__getitem__, text.split()))


@functools.lru_cache(2)
def word_bpe(text: str) -> WordBpe:
    return WordBpe(text)


def pack_frame(ids: list[int | None], tokens: list[bytes]) -> bytes:
    """Documents as a frame's content."""
    head = struct.pack("<I", len(ids)) + np.array([i is not None for i in ids], np.uint8).tobytes()
    return b"".join([head, np.array([i or 0 for i in ids], "<i8").tobytes(),
                     np.array([len(t) // 4 for t in tokens], "<u4").tobytes(), *tokens])


def unpack_frame(raw: bytes) -> tuple[list[int | None], list[bytes]]:
    n, = struct.unpack_from("<I", raw)
    known, at = np.frombuffer(raw, np.uint8, n, 4), 4 + n
    ids = np.frombuffer(raw, "<i8", n, at)
    ends = 4 * np.cumsum(np.frombuffer(raw, "<u4", n, at + 8 * n), dtype=np.int64) + at + 12 * n
    starts = [at + 12 * n, *ends[:-1].tolist()]
    return [int(i) if k else None for i, k in zip(ids, known)], [raw[a:b] for a, b in zip(starts, ends.tolist())]


def seek_table(frames: list[tuple[int, int, int]]) -> bytes:
    """The last part of a file, from each frame's compressed size, size and checksum."""
    rows = b"".join(struct.pack("<III", *f) for f in frames)
    return struct.pack("<II", _TABLE, len(rows) + 9) + rows + struct.pack("<IBI", len(frames), 0x80, _SEEKABLE)


def read_seek_table(file) -> list[tuple[int, int, int]]:
    """``(offset, compressed size, checksum)`` of each frame of an open file."""
    size = file.size()
    file.seek(size - 9)
    n, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 12 * n)
    found, at = [], 0
    for packed, _, checksum in struct.iter_unpack("<III", file.read(12 * n)):
        found.append((at, packed, checksum))
        at += packed
    return found


def read_frame(file, offset: int, packed: int, checksum: int) -> bytes:
    """One frame's content; damage is an error."""
    import xxhash
    import zstandard

    file.seek(offset)
    raw = zstandard.ZstdDecompressor().decompress(file.read(packed))
    if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != checksum:
        raise ValueError(f"the frame at {offset} is damaged")
    return raw


def write_token_files(docs: DataFrame, folder: str, vocab: str, end: int | None = END,
                      frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write the tokens of ``doc_id``, ``text`` in ascending ``doc_id`` order; return a row for each frame.

    Each task writes one file, named by its place in the order.  It appears
    under that name only when complete, and a task that runs again writes the
    same bytes.  ``folder`` must be one that all executors see.  Null ids come
    first, rows with equal ids keep their order in the table, and a null text
    has no tokens but ``end``.
    """
    def write(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import xxhash
        import zstandard
        from pyarrow import fs

        part = TaskContext.get().partitionId()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"tokens-{part:06d}.zst"
        attempt = f"{path}/.{name}-{TaskContext.get().taskAttemptId()}"
        bpe, packer = word_bpe(vocab), zstandard.ZstdCompressor(level=1, write_checksum=True)
        last = b"" if end is None else struct.pack("<I", end)
        frames, rows, at, ids, tokens, size = [], [], 0, [], [], 0

        def close(out) -> None:
            nonlocal at, ids, tokens, size
            raw = pack_frame(ids, tokens)
            packed = packer.compress(raw)
            out.write(packed)
            rows.append({"file": name, "part": part, "frame": len(frames), "offset": at, "bytes": len(packed),
                         "n_docs": len(ids), "n_tokens": size // 4, "first_id": ids[0], "last_id": ids[-1]})
            frames.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
            at, ids, tokens, size = at + len(packed), [], [], 0

        with store.open_output_stream(attempt) as out:
            for batch in batches:
                for i, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                    ids.append(i)
                    tokens.append(bpe.encode(text) + last)
                    size += len(tokens[-1])
                    if size >= frame_bytes:
                        close(out)
            if ids:
                close(out)
            out.write(seek_table(frames))
        store.move(attempt, f"{path}/{name}")
        schema = pa.schema([(c.split()[0], {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}[c.split()[1]])
                            for c in FRAMES.split(", ")])
        yield pa.RecordBatch.from_pylist(rows, schema)

    rows = keyed_rows(docs).select("doc.doc_id", "doc.text", "key")
    order = [F.col("doc_id").asc_nulls_first(), F.col("key").asc()]
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
                  .mapInArrow(write, FRAMES), "frames")


def read_token_files(frames: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``tokens`` of every document in the given frames.

    ``frames`` are rows of what ``write_token_files`` returned plus ``start``,
    the tokens before the frame.  ``tokens`` holds little-endian 32-bit ids.
    """
    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows = sorted(batch.to_pylist(), key=lambda r: (r["file"], r["frame"]))
            for name in dict.fromkeys(r["file"] for r in rows):
                with store.open_input_file(f"{path}/{name}") as file:
                    table = read_seek_table(file)
                    for r in (r for r in rows if r["file"] == name):
                        ids, tokens = unpack_frame(read_frame(file, *table[r["frame"]]))
                        counts = np.array([len(t) // 4 for t in tokens], np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids, pa.int64()), pa.array(r["start"] + np.cumsum(counts) - counts),
                             pa.array(counts), pa.array(tokens, pa.binary())],
                            names=["doc_id", "start", "n_tokens", "tokens"])

    tasks = max(1, frames.count() // 16)
    return frames.repartition(tasks).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, tokens binary")


def with_starts(frames: DataFrame) -> DataFrame:
    """``frames`` plus ``start``, the tokens of all frames before: added up by file, then within each file."""
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = frames.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    files = files.select("part", before(Window.orderBy("part")).alias("of_files"))
    own = frames.withColumn("start", before(Window.partitionBy("part").orderBy("frame")))
    return own.join(files, "part").withColumn("start", F.col("start") + F.col("of_files")).drop("of_files")


def write_and_read_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' tokens to files, read the files back and return each document's place and checksum."""
    folder = new_work_dir(spark, "tokens")
    frames = write_token_files(read_documents(spark, base_dir), folder, vocabulary(WORD_VOCABULARY))
    return read_token_files(with_starts(frames), folder).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
