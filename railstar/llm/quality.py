"""Text quality by random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector.  A word's context vector is the sum of its
neighbours' random vectors over the whole corpus, so words used alike point the same way.
Documents are the mean of their words' context vectors; a network with one hidden
layer learns labels from those, and a temperature fitted on rows it has not
learned from turns its output into probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.llm.corpus import beside_other_columns, documents, in_fold, read_corpus_table, staged

# Runs of letters, of digits and of other signs are words of their own.
_WORDS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
# Words are numbered by hash, so the table of vectors has a fixed size.
WORD_SLOTS = 1 << 14
DIMENSIONS = 48
# Non-zero entries of a random vector, and parts in which tasks hand over the table.
_ENTRIES = 4
_PARTS = 64
_TASKS_PER_MERGE = 256
_TABLE_SCHEMA = "task long, part long, n binary, vectors binary"


def _form(word: str) -> str:
    """The word in small letters; words in capitals are kept apart from the rest."""
    return ("^" if len(word) > 1 and word.isupper() else "") + word.lower()


class WordSlots(dict):
    """Slot of each word, remembered for up to ``capacity`` words."""

    def __init__(self, capacity: int = 500_000):
        super().__init__()
        self.capacity = capacity

    def __missing__(self, word: str) -> int:
        if len(self) >= self.capacity:
            self.clear()
        slot = self[word] = zlib.crc32(_form(word).encode()) % WORD_SLOTS
        return slot

    def of(self, text: str | None) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, _WORDS.findall(text or "")), np.int64)


def random_vectors(seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the few non-zero entries of each slot's random vector."""
    rng = np.random.default_rng(seed)
    return (rng.integers(0, DIMENSIONS, (WORD_SLOTS, _ENTRIES)),
            rng.choice([-1, 1], (WORD_SLOTS, _ENTRIES)))


def _sum_contexts(reach: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, (places, signs) = WordSlots(), random_vectors()
        table = np.zeros(WORD_SLOTS * DIMENSIONS, np.int64)
        seen = np.zeros(WORD_SLOTS, np.int64)

        def add(words: np.ndarray, neighbours: np.ndarray) -> None:
            for entry in range(_ENTRIES):
                np.add.at(table, words * DIMENSIONS + places[neighbours, entry],
                          signs[neighbours, entry])

        for batch in batches:
            for text in batch.column(0):
                words = slots.of(text.as_py())
                np.add.at(seen, words, 1)
                for distance in range(1, reach + 1):
                    add(words[distance:], words[:-distance])
                    add(words[:-distance], words[distance:])
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [pa.array([task] * _PARTS), pa.array(range(_PARTS)),
             pa.array([n.tobytes() for n in np.split(seen, _PARTS)]),
             pa.array([part.tobytes() for part in np.split(table, _PARTS)])],
            names=["task", "part", "n", "vectors"])

    return sums


def _add_tables(key: tuple, rows: pa.Table) -> pa.Table:
    def total(column: str) -> bytes:
        values = np.zeros(1, np.int64)
        for part in rows.column(column):
            values = values + np.frombuffer(part.as_py(), np.int64)
        return values.tobytes()

    return pa.table({"task": [key[0].as_py()], "part": [key[1].as_py()], "n": [total("n")],
                     "vectors": [total("vectors")]})


def word_vectors(docs: DataFrame, reach: int = 2) -> np.ndarray:
    """Context vectors of all word slots, from every text of ``docs``.

    The table has a fixed size (``WORD_SLOTS`` times ``DIMENSIONS``), however large
    the corpus.  The tasks' tables are added up in rounds, a few hundred at a time.  Vectors have length one and no common direction.
    """
    tables = staged(docs.select("text").mapInArrow(_sum_contexts(reach), _TABLE_SCHEMA), "tables")
    last_task = tables.agg(F.max("task")).first()[0] or 0
    while last_task > 0:
        group = F.floor(F.col("task") / _TASKS_PER_MERGE).alias("group")
        tables = staged(tables.groupBy(group, "part").applyInArrow(_add_tables, _TABLE_SCHEMA), "tables")
        last_task //= _TASKS_PER_MERGE
    parts = sorted(tables.select("part", "n", "vectors").collect())
    if not parts:
        return np.zeros((WORD_SLOTS, DIMENSIONS))
    seen = np.frombuffer(b"".join(n for _, n, _ in parts), np.int64)
    table = np.frombuffer(b"".join(v for _, _, v in parts), np.int64)
    table = table.reshape(WORD_SLOTS, DIMENSIONS) / np.maximum(seen, 1)[:, None]
    if seen.any():
        table[seen > 0] -= np.average(table, axis=0, weights=seen)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


class Network:
    """One hidden layer of tanh units and a logistic output, fitted by Adam."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, hidden: int = 32,
                 steps: int = 600, rate: float = 0.01, decay: float = 1e-3, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = inputs.mean(0), inputs.std(0) + 1e-6
        self.weights = [rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], hidden)),
                        np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        x = (inputs - self.mean) / self.spread
        slow, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            first, _, second, _ = self.weights
            active = np.tanh(x @ first + self.weights[1])
            error = (_logistic(active @ second + self.weights[3]) - labels) / len(labels)
            back = np.outer(error, second) * (1 - active ** 2)
            slopes = [x.T @ back + decay * first / len(first), back.sum(0),
                      active.T @ error + decay * second / len(second), error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                slow[i] = 0.9 * slow[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope ** 2
                self.weights[i] = self.weights[i] - rate * (slow[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.weights
        return np.tanh((inputs - self.mean) / self.spread @ first + bias) @ second + last

    def calibrate(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        """Choose the temperature under which ``labels`` are likeliest."""
        logits = self.logits(inputs)

        def loss(temperature: float) -> float:
            p = np.clip(_logistic(logits / temperature), 1e-9, 1 - 1e-9)
            return -float(np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)))

        self.temperature = min(np.geomspace(0.25, 16, 97), key=loss)

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return _logistic(self.logits(inputs) / self.temperature)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


class QualityModel:
    """Word vectors and the network on top of them."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        self.network: Network | None = None

    def pool(self, texts: pd.Series) -> np.ndarray:
        """Mean word vector of each text; zero for a text without words."""
        slots = _process_slots()
        pooled = np.zeros((len(texts), DIMENSIONS), np.float32)
        for i, text in enumerate(texts):
            words, n = np.unique(slots.of(text), return_counts=True)
            if len(words):
                pooled[i] = n @ self.vectors[words] / n.sum()
        return pooled

    def score(self, texts: pd.Series) -> np.ndarray:
        return self.network.probability(self.pool(texts))


_slots: list[WordSlots] = []


def _process_slots() -> WordSlots:
    if not _slots:
        _slots.append(WordSlots())
    return _slots[0]


def score_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """Add ``score``, the probability of label 1, to ``docs``, which needs ``doc_id`` and ``text``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1) of the rows to learn from; rows with
    a null are skipped, and contradicting labels of one id are averaged.  The network is fitted
    on at most ``most_labelled`` of them, chosen by hash, and calibrated on every fifth;
    word vectors come from all texts.  Null and empty texts and texts of unknown words
    are scored like a document with a zero vector.  Without labels every score is 0.5.
    A ``score`` column of ``docs`` is replaced; its other columns and repeated rows stay.
    """
    return beside_other_columns(docs, ["doc_id", "text"],
                                lambda rows: _scored(rows, labels, most_labelled), ("score",))


def _scored(docs: DataFrame, labels: DataFrame, most_labelled: int) -> DataFrame:
    spark = docs.sparkSession
    model = QualityModel(word_vectors(docs))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("array<float>")
    def pooled(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.pool(texts)))

    chosen = staged(labels.select(F.col("doc_id").alias("of"), F.col("quality").cast("double"))
                    .dropna().groupBy("of").agg(F.avg("quality").alias("quality"))
                    .orderBy(F.xxhash64("of"), "of").limit(most_labelled), "labels")
    rows = (docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("of"))
            .select("of", "quality", pooled("text").alias("vector"))
            .groupBy("of").agg(F.first("quality"), F.first("vector")).orderBy("of").collect())
    if not rows:
        return docs.withColumn("score", F.lit(0.5))
    inputs = np.array([r[2] for r in rows], np.float64)
    quality = np.array([r[1] for r in rows])
    check = np.arange(len(rows)) % 5 == 4
    model.network = Network(inputs[~check], quality[~check])
    if check.any():
        model.network.calibrate(inputs[check], quality[check])
    fitted = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(fitted.value.score(texts))

    return docs.withColumn("score", score("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    held_out = in_fold("doc_id", 4, 2)
    labels = read_corpus_table(spark, folder, "labels").where(~held_out)
    scored = score_quality(documents(spark, folder).select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
