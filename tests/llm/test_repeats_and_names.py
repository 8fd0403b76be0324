"""Repeated jobs, clashing column names and independent samples; all rows are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from railstar.llm import exact_dedup, language_id, lm_scoring, quality
from railstar.llm.corpus import staged
from railstar.session import new_work_dir


def test_a_repeated_batch_keeps_its_texts(spark):
    docs = staged(spark.createDataFrame([(1, "a  b"), (2, "a b"), (3, "c"), (None, None)],
                                        "doc_id long, text string"), "docs")
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "index"), buckets=2)

    def kept(batch):
        return sorted(map(str, exact_dedup.mark_copies(docs, index, batch).where("kept").collect()))

    # The first call has filled the index; the job is then repeated as if it had died.
    first = kept("monday")
    assert len(first) == 3 and kept("monday") == first
    assert kept("tuesday") == []


def test_columns_named_like_the_jobs_own_stay(spark):
    docs = spark.createDataFrame(
        [(i, "good words here" if i % 2 else "BAD 123 !!", "x", i, "f", "v") for i in range(20)],
        "doc_id long, text string, quality string, of long, found string, vector string")
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    scored = quality.score_quality(docs, labels)
    assert scored.columns == [*docs.columns, "score"]
    assert {(r.quality, r.of == r.doc_id, r.vector) for r in scored.collect()} == {("x", True, "v")}
    named = language_id.identify_languages(docs, docs.selectExpr("text", "'en' AS lang"))
    assert {(r.found, r.lang_pred) for r in named.collect()} == {("f", "en")}


def test_word_vectors_equal_brute_force(spark):
    texts = ["Wonderful days and wonderful NIGHTS", "days, nights and days", None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    places, signs = quality.random_vectors()
    slots = quality.WordSlots()
    table = np.zeros((quality.WORD_SLOTS, quality.DIMENSIONS))
    seen = np.zeros(quality.WORD_SLOTS)
    for text in texts:
        words = slots.of(text)
        for i, word in enumerate(words):
            seen[word] += 1
            for j in range(max(0, i - 2), min(len(words), i + 3)):
                if j != i:
                    np.add.at(table[word], places[words[j]], signs[words[j]])
    table /= np.maximum(seen, 1)[:, None]
    table[seen > 0] -= np.average(table, axis=0, weights=seen)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    assert np.allclose(quality.word_vectors(docs), table)
    assert slots["wonderful"] != slots["powerful"] and slots["days"] == slots["Days"]


def test_samples_draw_their_own_random_numbers():
    rng = np.random.default_rng(1)
    n = 20_000
    rows = pa.RecordBatch.from_pydict({
        "word_1": np.arange(n) // 4, "word_0": np.arange(n), "customers": np.full(n, 12),
        "tables": np.full(n, 4), "above": rng.random(n) / 10})
    tables = [next(lm_scoring._seat_contexts(["word_1"], 0.5, sample)(iter([rows]))).column("tables")
              .to_numpy() for sample in (0, 0, 1)]
    assert (tables[0] == tables[1]).all()
    share = rows.column("above").to_numpy()
    # What the pairs' weights explain is taken off; the rest must not be alike.
    rest = [t - np.polyval(np.polyfit(share, t, 3), share) for t in (tables[0], tables[2])]
    assert abs(np.corrcoef(*rest)[0, 1]) < 0.05
