"""The tables that the corpus jobs read, and a staging area for shared results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.session import new_work_dir

# White space that separates words: the space and the control characters from tab
# to carriage return.  ``bytes.split()`` splits at exactly these.
SPACES = r"[\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def beside_other_columns(docs: DataFrame, used: list[str], work: Callable[[DataFrame], DataFrame],
                         new: tuple[str, ...] = ()) -> DataFrame:
    """``work(docs)``, with the columns of ``docs`` that it does not use out of its way.

    They are renamed while ``work`` runs, so none can clash with a column that it makes.
    Returns the columns of ``docs`` and then ``new``, which replace equally named ones.
    """
    names = [c if c in used else f"other_{i}" for i, c in enumerate(docs.columns)]
    kept = [(c, name) for c, name in zip(docs.columns, names) if c not in new]
    found = work(docs.toDF(*names)).select(*[name for _, name in kept], *new)
    return found.toDF(*[c for c, _ in kept], *new)


def stored_row() -> Column:
    """Where a row of a stored table lies: its file and its place in the file.

    The place is the same in every scan.  ``monotonically_increasing_id`` is not: it counts
    within tasks, and a cluster that lost an executor may split the next scan differently.
    The fields are nullable, as they are once stored, so that a join of fresh and stored keys
    compares them without a cast and can use the partitioning that one side already has.
    """
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("place")).cast(
                        "struct<file:bigint,place:bigint>")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared area and read it back.

    The result no longer depends on the tasks that computed it, so a lost
    executor costs no recomputation, and several later steps can read it.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand rows to Python in batches of ``rows`` while jobs run inside the block.

    Whole texts can be long, and a task holds several copies of a batch.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def in_fold(key: str | Column, folds: int, fold: int) -> Column:
    """True for rows whose CRC-32 of the key's text leaves ``fold`` modulo ``folds``.

    A null key counts as empty text.
    """
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds == fold
