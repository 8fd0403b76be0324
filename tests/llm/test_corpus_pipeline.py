"""The stages from raw documents to packed sequences, on made-up rows with odd ones among them."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from railstar.llm import simhash
from railstar.llm.corpus import staged, stored_row

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string, size string"
# Columns that bear the names of results and of steps on the way.
CLASHES = ("a", "b", "c")
STORY = ("The old ferry left the harbour before sunrise and nobody on the pier noticed that "
         "the captain had forgotten his hat and the letters for the island ") * 6
# Invented texts; the ids 1 and null are used twice, for different texts.
ROWS = [
    (1, STORY + "again.", "en", "a"), (2, STORY + "again.", "en", "a"),
    (1, "Bread is baked at night so that it is fresh in the morning.", "en", "b"),
    (3, "Rain fell on the hills and the river rose by the evening.", "en", None),
    (None, "Snow covers the road to the upper village in winter.", "en", "b"),
    (None, "Every lamp in the long street was lit when they came home.", None, "a"),
    (4, "Every  lamp in the long street was lit when they came home.", "en", "a"),
    (5, None, "en", "a"), (6, "", None, None), (7, "123 456 --", "en", "b"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(*r, len(r[1] or ""), *CLASHES) for r in ROWS], SCHEMA).repartition(
        3).write.parquet(f"{path}/documents.parquet")
    return str(path)


def stored(spark, rows):
    return staged(spark.createDataFrame([(*r, 0, *CLASHES) for r in rows], SCHEMA), "rows")


def test_a_row_has_one_place_however_the_scan_is_split(spark):
    docs = staged(spark.range(20_000).select(F.col("id").alias("doc_id")).repartition(2), "rows")
    places = docs.select("doc_id", stored_row().alias("row"))
    before = set(places.collect())
    setting = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "4096")
    try:
        again = docs.select("doc_id", stored_row().alias("row"))
        assert again.rdd.getNumPartitions() > places.rdd.getNumPartitions()
        assert set(again.collect()) == before and len({r.row for r in before}) == 20_000
    finally:
        spark.conf.set(setting, usual)


def test_documents_without_language_go_and_clean_ones_stay(spark, folder):
    docs = stored(spark, ROWS)
    kept = corpus_pipeline.known_language(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {(r.kept, r.row, r.size) for r in kept.collect()} == {CLASHES}
    assert Counter(r.text for r in kept.collect()) == Counter(
        text for _, text, *_ in ROWS if any(c.isalpha() for c in text or ""))


def test_one_document_of_each_text_stays(spark, folder):
    kept = corpus_pipeline.distinct_texts(spark, stored(spark, ROWS), folder).collect()
    assert len(kept) == 7 and {(r.kept, r.row, r.size) for r in kept} == {CLASHES}
    ids = {" ".join((r.text or "").split()): r.doc_id for r in kept}
    assert len(ids) == 7 and ids[STORY + "again."] == 1 and ids[""] == 5
    assert ids[ROWS[5][1]] == 4


def test_one_document_of_each_near_duplicate_group_stays(spark, folder):
    docs = stored(spark, ROWS)
    kept = corpus_pipeline.distinct_contents(spark, docs, folder).collect()
    groups: dict[int, set] = {}
    for _, text, *_ in ROWS:
        groups.setdefault(simhash.simhash(text), set()).add(text)
    # The texts that are not copies lie far apart, so equal fingerprints are the groups.
    assert len(kept) == len(groups)
    assert {simhash.simhash(r.text) for r in kept} == set(groups)
    assert sum(r.doc_id is None for r in kept) == 1 and sum(r.doc_id == 1 for r in kept) == 2


def test_the_mix_repeats_whole_rows(spark, folder):
    docs = stored(spark, ROWS)
    mixed = corpus_pipeline.mixed_sources(spark, docs, folder)
    assert mixed.columns == docs.columns
    counts = Counter(mixed.collect())
    assert set(counts) <= set(docs.collect()) and max(counts.values()) <= 2 * 2


def test_the_whole_run(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert pieces and {p.doc_id for p in pieces} <= {1, 3, 4, None}


def test_no_documents_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
