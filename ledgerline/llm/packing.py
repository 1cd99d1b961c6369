"""Bounded-space packing of tokenised documents into fixed-size sequences.

Each task keeps at most ``open_windows`` unfinished sequences.  A document longer
than a sequence is cut into full sequences and a rest; the rest goes into the open
window that it fills best, and when it fits none, the fullest window is emitted and a
new one opened.  The windows left open at the end of all tasks are merged: their
pieces are laid end to end and cut at the sequence length, so that each merging task
leaves one unfilled sequence at most.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tokens import encode, vocabulary_path
from ledgerline.session import scratch_folder
from ledgerline.sources.tables import read_table

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 64
SEPARATOR_ID = 1
#: Leftover windows that one merging task lays end to end.
WINDOWS_PER_MERGE = 4096

PIECE = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
    ("offset", pa.int64()),
])
OPEN_PIECE = PIECE.append(pa.field("ids", pa.binary()))
PIECE_DDL = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
             "sequence_id bigint, offset bigint")

Piece = tuple[int, int, int, np.ndarray]


class _Numbers:
    """Sequence ids that no other task or phase uses."""

    def __init__(self, phase: int) -> None:
        self.next = (phase << 61) | (TaskContext.get().partitionId() << 36)

    def take(self) -> int:
        self.next += 1
        return self.next - 1


def _rows(pieces: list[Piece], sequence: int, keep_ids: bool) -> list[tuple]:
    """Pieces are (doc_id, start, doc_tokens, ids)."""
    out, offset = [], 0
    for doc_id, start, doc_tokens, ids in pieces:
        raw = ids.tobytes()
        out.append((doc_id, start, len(ids), zlib.crc32(raw), doc_tokens, sequence, offset,
                    raw if keep_ids else None))
        offset += len(ids)
    return out


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * (len(schema) + 1)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[i], field.type) for i, field in enumerate(schema)], schema=schema)


def _pack(batches: Iterator[pa.RecordBatch], path: str, size: int,
          most_open: int) -> Iterator[pa.RecordBatch]:
    numbers = _Numbers(0)
    windows: dict[int, list[Piece]] = {}
    free: list[tuple[int, int]] = []  # (free tokens, window), ascending
    opened = 0
    for batch in batches:
        out: list[tuple] = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = np.append(encode(text.as_py() or "", path), np.uint32(SEPARATOR_ID))
            full = len(ids) // size * size
            for start in range(0, full, size):
                piece = (doc_id, start, len(ids), ids[start:start + size])
                out += _rows([piece], numbers.take(), False)
            rest = len(ids) - full
            if not rest:
                continue
            at = bisect_left(free, (rest, -1))
            if at < len(free):
                left, window = free.pop(at)
            else:
                if len(free) == most_open:
                    _, fullest = free.pop(0)
                    out += _rows(windows.pop(fullest), numbers.take(), False)
                left, window, opened = size, opened, opened + 1
                windows[window] = []
            windows[window].append((doc_id, full, len(ids), ids[full:].copy()))
            if left == rest:
                out += _rows(windows.pop(window), numbers.take(), False)
            else:
                insort(free, (left - rest, window))
        yield _batch(out, OPEN_PIECE)
    for pieces in windows.values():
        yield _batch(_rows(pieces, numbers.take(), True), OPEN_PIECE)


def _merge(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    numbers = _Numbers(1)
    pieces: list[Piece] = []
    filled = 0
    for batch in batches:
        out: list[tuple] = []
        for row in batch.select(["doc_id", "start", "doc_tokens", "ids"]).to_pylist():
            ids, start = np.frombuffer(row["ids"], "<u4"), row["start"]
            while len(ids):
                part, ids = ids[:size - filled], ids[size - filled:]
                pieces.append((row["doc_id"], start, row["doc_tokens"], part))
                start, filled = start + len(part), filled + len(part)
                if filled == size:
                    out += _rows(pieces, numbers.take(), False)
                    pieces, filled = [], 0
        yield _batch(out, PIECE)
    yield _batch(_rows(pieces, numbers.take(), False), PIECE)


def pack_documents(documents: DataFrame, vocabulary: str | None = None,
                   size: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece: where a run of a document's token ids lies in a sequence.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Every id
    and the separator after each document lie in exactly one piece; a null or empty
    text is its separator alone.  Repeated rows are packed once each.
    """
    path = vocabulary or vocabulary_path()
    spark = documents.sparkSession
    folder = scratch_folder(spark, "packing")
    (documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
     .mapInArrow(lambda it: _pack(it, path, size, open_windows), f"{PIECE_DDL}, ids binary")
     .write.parquet(folder))
    packed = spark.read.schema(f"{PIECE_DDL}, ids binary").parquet(folder)
    left_open = packed.filter("ids is not null")
    n_windows = left_open.filter("offset = 0").count()
    merged = (left_open.repartition(n_windows // WINDOWS_PER_MERGE + 1, "sequence_id")
              .sortWithinPartitions("sequence_id", "offset")
              .mapInArrow(lambda it: _merge(it, size), PIECE_DDL))
    return packed.filter("ids is null").drop("ids").union(merged)


def token_sequences(documents: DataFrame, pieces: DataFrame,
                    vocabulary: str | None = None) -> DataFrame:
    """The packed sequences: ``sequence_id`` and its token ids in order, unpadded."""
    path = vocabulary or vocabulary_path()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, own in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                ids = np.append(encode(text.as_py() or "", path), np.uint32(SEPARATOR_ID))
                yield pa.RecordBatch.from_pydict({
                    "sequence_id": [p["sequence_id"] for p in own],
                    "offset": [p["offset"] for p in own],
                    "ids": pa.array([ids[p["start"]:p["start"] + p["length"]].astype(np.int32)
                                     for p in own], pa.list_(pa.int32()))})

    by_document = pieces.groupBy("doc_id").agg(
        F.collect_list(F.struct("sequence_id", "offset", "start", "length")).alias("pieces"))
    runs = (documents.select("doc_id", "text").join(by_document, "doc_id")
            .select("text", "pieces")
            .mapInArrow(cut, "sequence_id bigint, offset bigint, ids array<int>"))
    return runs.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))),
                              lambda run: run["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
