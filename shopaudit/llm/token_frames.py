"""Token files from which single documents can be read.

A file holds one zstandard frame per document, each an array of little-endian unsigned
32-bit ids.  Two skippable frames close it: the document ids in file order, then a seek
table in the public seekable zstandard layout, with each frame's compressed size, plain
size and checksum (low half of the plain bytes' XXH64).  ``zstd -d`` therefore unpacks a
file to all of its ids, and a reader of one document fetches the two tables and one frame.

Documents are dealt to files by ranges of their id.  Every range is written by the task that
encodes it, so the corpus is shuffled once, as text.  A task that runs again writes a new
file; only files named in the manifest belong to the set.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopaudit.llm.encoding import encoder
from shopaudit.llm.staging import id_and_text, staged

SEEK_FRAME = 0x184D2A5E      # skippable frame that holds the seek table
IDS_FRAME = 0x184D2A50       # skippable frame that holds the document ids
SEEK_END = 0x8F92EAB1        # last four bytes of a seekable file
CHECKSUMS = 0x80             # flag: entries carry checksums
READ_BYTES = 8 << 20

MANIFEST = "file long, path string, documents long, tokens long"
TOKENS = "doc_id long, start long, n_tokens long, ids binary"


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Writes one token file; ``add`` takes a document's ids as packed bytes."""

    def __init__(self, path: str):
        system, at = _open(path)
        system.create_dir(at.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(at, compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.doc_ids: list[int] = []
        self.entries: list[bytes] = []
        self.tokens = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.out.write(frame)
        self.doc_ids.append(doc_id)
        self.entries.append(struct.pack("<III", len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.tokens += len(ids) // 4

    def close(self) -> None:
        ids = np.asarray(self.doc_ids, "<i8").tobytes()
        head = struct.pack("<II", IDS_FRAME, len(ids))
        self.out.write(head + ids)
        # The ids frame is an entry of the seek table too, as frame offsets are its sums.
        self.entries.append(struct.pack("<III", len(head) + len(ids), 0, 0))
        table = b"".join(self.entries)
        self.out.write(struct.pack("<II", SEEK_FRAME, len(table) + 9) + table
                       + struct.pack("<IBI", len(self.entries), CHECKSUMS, SEEK_END))
        self.out.close()


class TokenFile:
    """Reads documents of one token file by position or id."""

    def __init__(self, path: str):
        system, at = _open(path)
        self.path = path
        self.file = system.open_input_file(at)
        size = self.file.size()
        count, _, end = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if end != SEEK_END:
            raise ValueError(f"{path} is not a seekable token file")
        table = np.frombuffer(self.file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3)
        self.sizes, self.plain, self.sums = (table[:-1, k].astype(np.int64) for k in range(3))
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.doc_ids = np.frombuffer(
            self.file.read_at(int(table[-1, 0]) - 8, int(self.starts[-1]) + 8), "<i8")

    def _unpack(self, k: int, frame: bytes) -> bytes:
        ids = zstandard.ZstdDecompressor().decompress(frame) if self.plain[k] else b""
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != self.sums[k]:
            raise ValueError(f"{self.path}: frame {k} does not match its checksum")
        return ids

    def at(self, k: int) -> bytes:
        return self._unpack(k, self.file.read_at(int(self.sizes[k]), int(self.starts[k])))

    def find(self, doc_id: int) -> list[bytes]:
        """The ids of every document with this id; the document ids are in order."""
        low, high = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return [self.at(k) for k in range(low, high)]

    def __iter__(self) -> Iterator[tuple[int, bytes]]:
        k = 0
        while k < len(self.doc_ids):
            last = max(k + 1, int(np.searchsorted(self.starts, self.starts[k] + READ_BYTES, "right")) - 1)
            base = int(self.starts[k])
            part = self.file.read_at(int(self.starts[last]) - base, base)
            for k in range(k, last):
                start = int(self.starts[k]) - base
                yield int(self.doc_ids[k]), self._unpack(k, part[start:start + int(self.sizes[k])])
            k = last


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode documents and write them in ascending id order; returns the manifest.

    ``folder`` is one that all executors reach.  Every document ends with ``end_id``, so an
    empty or null text has one token.  Rows that repeat an id all stay, next to each other;
    rows without an id are left out, since a reader could not ask for them.  An empty table
    gives an empty manifest.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, end = TaskContext.get().partitionId(), np.uint32(end_id).astype("<u4").tobytes()
        path, out = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex[:8]}.zst", None
        for batch in batches:
            out = out or TokenFileWriter(path)
            for doc_id, tokens in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1))):
                out.add(doc_id, tokens + end)
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{
                "file": part, "path": path, "documents": len(out.doc_ids), "tokens": out.tokens}])

    ordered = (id_and_text(docs, id_col, text_col).where(F.col("doc_id").isNotNull())
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return staged(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """All documents of a set of token files, with the number of tokens before each.

    The running sum over files has one row per file, not per document.
    """
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                rows, size = [], 0
                for doc_id, ids in TokenFile(path):
                    rows.append((doc_id, start, len(ids) // 4, ids))
                    start += len(ids) // 4
                    size += len(ids)
                    if size > READ_BYTES:
                        yield _rows(rows)
                        rows, size = [], 0
                if rows:
                    yield _rows(rows)

    count = max(1, manifest.count())
    return (files.select("path", "before").repartition(count, "path").mapInArrow(read, TOKENS))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                           names=["doc_id", "start", "n_tokens", "ids"])
