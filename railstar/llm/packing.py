"""Pack token sequences online, with a bounded number of open windows per task.

Each task reads its documents once.  A document goes whole to the open window that it
fills best.  When no window has room for it, the fullest one is topped up with the
document's first tokens and leaves complete.  At the end of a task the
windows still open are poured together, so at most one part-filled window per task
remains; those are merged in rounds, a few hundred tasks at a time.  Only the last
round leaves one part-filled sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.llm.corpus import documents, short_batches, staged
from railstar.llm.tokens import ID_TYPE, default_tokenizer_path, word_tokenizer

PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, "
                "sequence_id long, offset long, ids binary, part_filled boolean, task long")
_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                     ("offset", pa.int64()), ("ids", pa.binary()), ("part_filled", pa.bool_()),
                     ("task", pa.int64())])

# A piece of a document in a window: (doc_id, start, ids, doc_tokens).
Piece = tuple[int | None, int, np.ndarray, int]


class Window:
    """Pieces that will stand one after the other in one sequence."""

    def __init__(self) -> None:
        self.pieces: list[Piece] = []
        self.used = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += len(piece[2])


def split_piece(piece: Piece, at: int) -> tuple[Piece, Piece]:
    doc_id, start, ids, total = piece
    return (doc_id, start, ids[:at], total), (doc_id, start + at, ids[at:], total)


def pack_online(pieces: Iterator[Piece], capacity: int, open_windows: int
                ) -> Iterator[tuple[Window, bool]]:
    """Yield (window, part-filled) for all pieces; at most one window is part-filled."""
    windows: list[Window] = []
    for piece in pieces:
        while len(piece[2]) >= capacity:
            head, piece = split_piece(piece, capacity)
            full = Window()
            full.add(head)
            yield full, False
        if not len(piece[2]):
            continue
        fits = [w for w in windows if capacity - w.used >= len(piece[2])]
        if fits:
            best = max(fits, key=lambda w: w.used)
        elif len(windows) < open_windows:
            windows.append(best := Window())
        else:
            fullest = max(windows, key=lambda w: w.used)
            if room := capacity - fullest.used:
                head, piece = split_piece(piece, room)
                fullest.add(head)
            windows.remove(fullest)
            yield fullest, False
            windows.append(best := Window())
        best.add(piece)
        if best.used == capacity:
            windows.remove(best)
            yield best, False
    last = Window()
    for window in sorted(windows, key=lambda w: -w.used):
        for piece in window.pieces:
            while last.used + len(piece[2]) >= capacity:
                head, piece = split_piece(piece, capacity - last.used)
                last.add(head)
                yield last, False
                last = Window()
            if len(piece[2]):
                last.add(piece)
    if last.used:
        yield last, True


def _as_batches(windows: Iterator[tuple[Window, bool]], first_id: int, task: int,
                rows: int = 2000) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    for number, (window, part_filled) in enumerate(windows):
        offset = 0
        for doc_id, start, ids, total in window.pieces:
            out.append((doc_id, start, len(ids), total, first_id + number, offset,
                        ids.tobytes(), part_filled, task))
            offset += len(ids)
        if len(out) >= rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*out), _PIECES)], schema=_PIECES)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*out), _PIECES)], schema=_PIECES)


def _pack_documents(tokenizer_path: str, end_id: int, capacity: int, open_windows: int
                    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        end = np.array([end_id], ID_TYPE).tobytes()

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.frombuffer(tokenizer.encode(text.as_py()) + end, ID_TYPE)
                    yield doc_id, 0, ids, len(ids)

        task = TaskContext.get().partitionId()
        yield from _as_batches(pack_online(pieces(), capacity, open_windows), task << 32, task)

    return pack


def _merge_group(capacity: int, round_: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        group = key[0].as_py()
        rows = rows.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        pieces = ((r["doc_id"], r["start"], np.frombuffer(r["ids"], ID_TYPE), r["doc_tokens"])
                  for r in rows.to_pylist())
        first_id = (round_ << 56) + (group << 32)
        return pa.Table.from_batches(
            _as_batches(pack_online(pieces, capacity, 1), first_id, group), _PIECES)

    return merge


def pack_sequences(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096,
                   open_windows: int = 64, tasks_per_merge: int = 256) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``capacity`` ids.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.  A document's ids are those of its whole text followed
    by ``end_id``, so a null or empty text is one id.  Repeated rows are packed as
    often as they occur, and a null ``doc_id`` stays null.  An empty table gives no rows.

    One row per piece: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` (ids of the document), ``sequence_id``, ``offset``
    (place in the sequence) and ``ids`` (little-endian unsigned 32-bit).  Every
    sequence but one is full.  ``open_windows`` bounds a task's memory.
    """
    pack = _pack_documents(tokenizer_path, end_id, capacity, open_windows)
    with short_batches(docs.sparkSession):
        packed = staged(docs.select(F.col("doc_id").cast("long"), "text")
                        .mapInArrow(pack, PIECE_SCHEMA), "packed")
    done = packed.where(~F.col("part_filled"))
    rest = packed.where("part_filled")
    last_task = rest.agg(F.max("task")).first()[0] or 0
    round_ = 0
    while last_task > 0:
        round_ += 1
        merged = staged(rest.groupBy(F.floor(F.col("task") / tasks_per_merge).alias("group"))
                        .applyInArrow(_merge_group(capacity, round_), PIECE_SCHEMA), "merged")
        done = done.unionByName(merged.where(~F.col("part_filled")))
        rest = merged.where("part_filled")
        last_task //= tasks_per_merge
    return done.unionByName(rest).drop("part_filled", "task")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands, with a checksum of its ids."""
    pieces = pack_sequences(documents(spark, folder), default_tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
