"""Write fixed-width token matrices by best-fit-decreasing packing.

Each task gathers documents into pools of a bounded number of tokens and packs a pool
at a time: pieces from longest to shortest, each into the sequence whose free room
fits it most tightly.  A segment tree over the amounts of free room finds that
sequence.  Documents longer than a sequence are split without loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.llm.corpus import documents
from railstar.llm.tokens import ID_TYPE, default_tokenizer_path, word_tokenizer

MATRIX_SCHEMA = ("sequence_id long, doc_ids array<long>, starts array<long>, "
                 "cu_seqlens array<int>, ids binary, position_ids binary")
_MATRIX = pa.schema([("sequence_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                     ("starts", pa.list_(pa.int64())), ("cu_seqlens", pa.list_(pa.int32())),
                     ("ids", pa.binary()), ("position_ids", pa.binary())])


class FreeRoom:
    """Open sequences by free room, with a segment tree to find the tightest fit."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += by
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self._sequences[room].append(sequence)
        self._change(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the smallest room of at least ``least``."""
        node = self._leaves + least
        if not self._count[node]:
            # Climb until a right-hand neighbour holds sequences, then go down leftmost.
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return self._sequences[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Group the indexes of ``lengths`` (each at most ``capacity``) into sequences."""
    free, sequences = FreeRoom(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take(lengths[i])
        if found:
            number, room = found
        else:
            number, room = len(sequences), capacity
            sequences.append([])
        sequences[number].append(i)
        if room > lengths[i]:
            free.put(number, room - lengths[i])
    return sequences


def _matrix_rows(pool: list[tuple[int | None, int, np.ndarray]], capacity: int, pad_id: int,
                 first_id: int) -> pa.RecordBatch:
    rows = []
    for number, members in enumerate(best_fit_decreasing([len(p[2]) for p in pool], capacity)):
        lengths = [len(pool[i][2]) for i in members]
        ids = np.full(capacity, pad_id, ID_TYPE)
        positions = np.zeros(capacity, ID_TYPE)
        ends = np.cumsum([0, *lengths])
        for i, at, n in zip(members, ends, lengths):
            ids[at:at + n] = pool[i][2]
            positions[at:at + n] = np.arange(n)
        rows.append((first_id + number, [pool[i][0] for i in members],
                     [pool[i][1] for i in members], ends.tolist(), ids.tobytes(),
                     positions.tobytes()))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows), _MATRIX)], schema=_MATRIX)


def _write_rows(tokenizer_path: str, end_id: int, pad_id: int, capacity: int, pool_tokens: int
                ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        end = np.array([end_id], ID_TYPE).tobytes()
        next_id = TaskContext.get().partitionId() << 32
        pool: list[tuple[int | None, int, np.ndarray]] = []
        gathered = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(tokenizer.encode(text.as_py()) + end, ID_TYPE)
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    pool.append((doc_id, start, piece))
                    gathered += len(piece)
                    if gathered >= pool_tokens:
                        yield (rows := _matrix_rows(pool, capacity, pad_id, next_id))
                        next_id, pool, gathered = next_id + rows.num_rows, [], 0
        if pool:
            yield _matrix_rows(pool, capacity, pad_id, next_id)

    return write


def token_matrices(docs: DataFrame, tokenizer_path: str, end_id: int = 2, pad_id: int = 0,
                   capacity: int = 4096, pool_tokens: int = 2_000_000) -> DataFrame:
    """Rows of ``capacity`` token ids that hold every document's tokens exactly once.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.  A document's ids are those of its whole text and
    ``end_id``; a null or empty text is that one id.  Repeated rows are written as often
    as they occur, a null ``doc_id`` stays null, and an empty table gives no rows.

    One row per sequence: ``doc_ids`` and ``starts`` (which document each segment comes
    from, and how many of its ids stand before), ``cu_seqlens`` (segment ends, from 0),
    and the matrices' rows ``ids`` and ``position_ids`` as little-endian unsigned 32-bit
    numbers.  Positions start again at 0 with each segment; the rest is ``pad_id``.
    ``pool_tokens`` bounds a task's memory.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _write_rows(tokenizer_path, end_id, pad_id, capacity, pool_tokens), MATRIX_SCHEMA)


def corpus_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """The token matrices of all documents."""
    return token_matrices(documents(spark, folder), default_tokenizer_path())
