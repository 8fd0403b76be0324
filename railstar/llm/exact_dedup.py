"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, so new data meets it in a
sort-merge join that moves only the new data.  Digests that the index lacks are
appended; everything else repeats a text that is already kept.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.llm.corpus import SPACES, beside_other_columns, documents, staged, stored_row
from railstar.session import new_work_dir

# ``duplicate_groups`` over the table ``documents``.
DUPLICATE_GROUPS_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ").cast("binary"), 256)


class DigestIndex:
    """Digests of the texts kept so far, with the row that keeps each text.

    ``path`` is a folder that all executors reach; a later session opens the same index by
    the same path and number of buckets.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.path = path
        self.buckets = buckets
        self.table = "digest_index_" + hashlib.md5(path.encode()).hexdigest()
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (text_sha256 STRING, keep_id BIGINT, "
                  "keep_row STRUCT<file: BIGINT, place: BIGINT>, batch STRING) USING parquet "
                  f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{path}'")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        # One task writes one bucket, so a batch adds one sorted file to each.
        (rows.repartition(self.buckets, "text_sha256").write.format("parquet").mode("append")
         .option("path", self.path).bucketBy(self.buckets, "text_sha256").sortBy("text_sha256")
         .saveAsTable(self.table))


def mark_copies(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to ``docs``.

    ``docs`` needs ``doc_id`` and ``text`` and must come from stored files, as rows are told apart by their place there;
    columns of it with the new names are replaced.  Of the rows with one text, the one
    with the smallest ``doc_id`` stays, unless an earlier batch already kept the text.
    Of rows that share that id too, the first one read stays.  A null id comes after all
    others.  ``group_size`` counts the batch's rows with the text.  Null and empty
    texts are equal.  An empty table gives no rows and leaves the index as it is.

    Name the ``batch`` to make a stopped job safe to repeat: the same name with the same stored
    files keeps the same rows, although the index has their texts already.
    """
    name = batch or uuid.uuid4().hex
    return beside_other_columns(docs, ["doc_id", "text"], lambda rows: _mark(rows, index, name),
                                ("keep_id", "group_size", "kept", "text_sha256"))


def _mark(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    docs = (docs.withColumn("row", stored_row())
            .withColumn("text_sha256", text_digest(F.col("text"))))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"),
                           F.col("doc_id").cast("long").alias("id"), F.col("row")))
    texts = staged(docs.groupBy("text_sha256").agg(first.alias("first"),
                                                   F.count(F.lit(1)).alias("group_size")), "texts")
    new = texts.join(index.entries().hint("merge"), "text_sha256", "left_anti")
    index.append(new.select("text_sha256", F.col("first.id").alias("keep_id"),
                            F.col("first.row").alias("keep_row"), F.lit(batch).alias("batch")))
    keepers = texts.join(index.entries().hint("merge"), "text_sha256").select(
        "text_sha256", "group_size", "keep_id",
        F.when(F.col("batch") == batch, F.col("keep_row")).alias("own_row"))
    return (docs.join(staged(keepers, "keepers"), "text_sha256")
            .withColumn("kept", F.coalesce(F.col("row") == F.col("own_row"), F.lit(False))))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the document that keeps its text, through a new index."""
    index = DigestIndex(spark, new_work_dir(spark, "digest-index"))
    return mark_copies(documents(spark, folder).select("doc_id", "text"), index).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
