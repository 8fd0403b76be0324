"""Language identification by rank-order profiles of character n-grams.

A language's profile is its most frequent n-grams in order.  A document is compared
with each profile by how far its own most frequent n-grams are out of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railstar.llm.corpus import beside_other_columns, documents, in_fold

UNKNOWN = "und"
# An n-gram is one number with 21 bits for each code point, so at most three fit.
_CODE_POINT_BITS = 21
LONGEST_GRAM = 3

_letter_table: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    if not _letter_table:
        _letter_table.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool))
    return _letter_table[0]


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters and their counts.

    Letters are lower-cased, and everything between two words counts as one space.
    No n-grams without a letter.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32).astype(np.int64)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    points = np.concatenate([[32], np.where(letter, points, 32), [32]])
    points = points[np.concatenate([[True], (points[1:] != 32) | (points[:-1] != 32)])]
    grams, counts = [], []
    gram = points
    for n in range(1, LONGEST_GRAM + 1):
        if n > 1:
            gram = (gram[:-1] << _CODE_POINT_BITS) | points[n - 1:]
        found, times = np.unique(gram, return_counts=True)
        keep = found != 32
        grams.append(found[keep])
        counts.append(times[keep])
    return np.concatenate(grams), np.concatenate(counts)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by n-gram."""
    return grams[np.lexsort((grams, -counts))[:size]]


def _sum_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    counts = np.bincount(where, np.concatenate([p[1] for p in parts]), len(grams))
    return grams, counts.astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the n-gram counts of a task's documents by language."""
    totals: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
            parts = totals.setdefault(lang, [])
            parts.append(gram_counts(text.as_py()))
            if len(parts) >= 256:
                totals[lang] = [_sum_counts(parts)]
    for lang, parts in totals.items():
        grams, counts = _sum_counts(parts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
            names=["lang", "gram", "n"])


def language_profiles(labelled: DataFrame, size: int = 300) -> DataFrame:
    """(lang, gram, place): the ``size`` most frequent n-grams of each language.

    ``labelled`` needs ``text`` and ``lang``; rows with a null in either are skipped.
    """
    counts = (labelled.select("text", "lang").dropna()
              .mapInArrow(_count_by_language, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= size)
            .select("lang", "gram", "place"))


class ProfileMatcher:
    """Compares texts with language profiles that fit in memory."""

    def __init__(self, profiles: list[tuple[str, int, int]], size: int):
        self.size = size
        self.languages = sorted({lang for lang, _, _ in profiles})
        self.grams = np.unique(np.array([g for _, g, _ in profiles], np.int64))
        # Place of each n-gram in each profile; ``size`` where a profile lacks it.
        self.places = np.full((len(self.languages), len(self.grams) + 1), -1, np.int64)
        number = {lang: i for i, lang in enumerate(self.languages)}
        for lang, gram, place in profiles:
            self.places[number[lang], np.searchsorted(self.grams, gram)] = place - 1

    def predict(self, text: str | None) -> tuple[str, float]:
        grams, counts = gram_counts(text or "")
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        own = most_frequent(grams, counts, self.size)
        at = np.searchsorted(self.grams, own)
        known = at < len(self.grams)
        known[known] = self.grams[at[known]] == own[known]
        places = self.places[:, np.where(known, at, len(self.grams))]
        distance = np.where(places < 0, self.size, np.abs(places - np.arange(len(own)))).sum(1)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - float(distance[best]) / (self.size * len(own))


def identify_languages(docs: DataFrame, labelled: DataFrame, size: int = 300) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, which needs ``text``.

    Profiles come from ``labelled`` (``text``, ``lang``).  A prediction sees only the
    whole text.  ``score`` is 1 where all n-grams are in place and 0 where the profile
    has none of them.  Null and empty texts and texts without a letter get ``und``
    and 0, and so does every text when no language was learned.  Columns of ``docs``
    with the names of the new ones are replaced; ties go to the language that sorts first.

    The profiles are sent to every task: ``size`` numbers for each language.
    """
    profiles = [tuple(r) for r in language_profiles(labelled, size).collect()]
    matcher = docs.sparkSession.sparkContext.broadcast(ProfileMatcher(profiles, size))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            yield pd.DataFrame([matcher.value.predict(t) for t in part],
                               columns=["lang_pred", "score"])

    return beside_other_columns(
        docs, ["text"], lambda rows: rows.withColumn("found", predict("text")).select(
            "*", "found.lang_pred", "found.score"), ("lang_pred", "score"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = documents(spark, folder).withColumn("held_out", in_fold("doc_id", 3, 1))
    return (identify_languages(docs, docs.where(~F.col("held_out")))
            .select("doc_id", "held_out", "lang_pred", "score"))
