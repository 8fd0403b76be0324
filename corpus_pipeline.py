"""From raw documents to packed training sequences, one operator after the other.

``run`` applies the stages in order and stores each one's result, so a stage reads what
its predecessor kept from disk and a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.llm.corpus import beside_other_columns, documents, short_batches, staged
from railstar.llm.exact_dedup import DigestIndex, mark_copies
from railstar.llm.language_id import UNKNOWN, identify_languages
from railstar.llm.mixing import mix_sources, repeated
from railstar.llm.packing import pack_sequences
from railstar.llm.simhash import without_near_duplicates
from railstar.llm.tokens import default_tokenizer_path
from railstar.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language; ``lang`` becomes the predicted one.

    Null and empty texts and texts without a letter go; repeated rows stay.  The result is
    stored here, so that texts reach the Python workers in short batches.
    """
    with short_batches(spark):
        return staged(beside_other_columns(
            docs, ["text", "lang"], lambda rows: identify_languages(rows, rows)
            .where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred"))), "languages")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text: the smallest id, null last; ties go to the first stored row."""
    index = DigestIndex(spark, new_work_dir(spark, "digest-index"))
    return beside_other_columns(docs, ["doc_id", "text"],
                                lambda rows: mark_copies(rows, index).where("kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin documents until the sources have their target weights.

    A null source is one of its own.  Repeated rows are drawn each for itself.
    """
    return beside_other_columns(docs, ["doc_id", "source", "text"],
                                lambda rows: repeated(mix_sources(rows)))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into training sequences; each row is packed as often as it occurs."""
    return pack_sequences(docs, default_tokenizer_path())


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", distinct_contents),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the table ``documents`` in ``folder`` through all stages; returns the packed pieces."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
