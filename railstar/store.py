"""Path-based Parquet tables of one store (raw, typed, dimensions, fact, logs).

Appends are made repeatable by writing each batch into its own partition
(``load_id``) with dynamic partition overwrite: a retried batch replaces its
own earlier output instead of adding a second copy.  Changing rows of a
stored table (upsert, update) is staged: the new content is written to a
staging folder first, then replaces only the affected partitions, since a
Parquet table cannot be overwritten from a plan that still reads it.
Assumes a single writer per table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Bring the rows of each output partition together before a partitioned write.

    The number of files then follows the amount of data instead of tasks times
    partitions; adaptive execution splits large partitions over several tasks.
    """
    return df.hint("rebalance", *map(F.col, partition_by))


def gathered_by(df: DataFrame, column: str) -> DataFrame:
    """Bring the rows of each value of ``column`` together, in tasks of about equal size.

    Rows are dealt out by ranges of the value and a hash of the row, so a value that holds
    much of the data is shared by several tasks, however few tasks its rows come from.
    """
    return df.repartitionByRange(column, F.xxhash64(*df.columns))


def _writer(df: DataFrame, partition_by: list[str] | None, gathered: bool = False
            ) -> DataFrameWriter:
    """``gathered`` rows lie together by partition already and are written as they are."""
    if partition_by and not gathered:
        df = rebalanced(df, partition_by)
    # Hashed keys are hex text, which takes about half the space in this format.
    writer = df.write.option("compression", "zstd")
    return writer.partitionBy(*partition_by) if partition_by else writer


class Store:
    """Tables stored as Parquet folders below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table; with ``schema`` only those columns, in that order."""
        df = self.spark.read.parquet(self.path(name))
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return df

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        """Read a table, or an empty frame of ``schema`` when it does not exist yet."""
        try:
            return self.read(name, schema)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def read_partitions(self, name: str, values: DataFrame) -> DataFrame:
        """Read only the partitions whose partition-column values occur in
        ``values`` (a frame of those columns).

        The distinct values are few (one per partition touched), so they are
        taken to the driver and become a literal filter that prunes the
        listing: untouched partitions are never opened.
        """
        cond = F.lit(False)
        for row in values.distinct().collect():
            term = F.lit(True)
            for c, v in zip(values.columns, row):
                term = term & (F.col(c).isNull() if v is None else F.col(c) == F.lit(v))
            cond = cond | term
        return self.read(name).where(cond)

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Add rows as new files; existing files are not touched."""
        _writer(df, partition_by).mode("append").parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                  gathered: bool = False) -> None:
        """Replace the whole table (``df`` must not read from it)."""
        (_writer(df, partition_by, gathered).mode("overwrite")
         .option("partitionOverwriteMode", "static").parquet(self.path(name)))

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str],
                           gathered: bool = False) -> None:
        """Replace exactly the partitions present in ``df``; others stay.

        ``df`` must not read from the table itself (use :meth:`rewrite`).
        """
        (_writer(df, partition_by, gathered).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.path(name)))

    def replace_loads(self, name: str, df: DataFrame, load_ids: list[str],
                      gathered: bool = False) -> DataFrame:
        """Replace the partitions ``load_ids`` with ``df``, which holds rows of all of them,
        and read these back: later steps then need no copy of ``df``."""
        self.replace_partitions(name, df, ["load_id"], gathered)
        # With the schema given, an id made of digits alone stays text.
        stored = self.spark.read.schema(df.schema).parquet(self.path(name))
        return stored.where(F.col("load_id").isin(load_ids)).select(*df.columns)

    def empty_partition(self, name: str, column: str, value: object) -> None:
        """Leave one partition of a table without rows; the others stay."""
        rows = self.read(name).drop(column).limit(0)
        (self.spark.createDataFrame([], rows.schema).write.mode("overwrite")
         .option("partitionOverwriteMode", "static")
         .parquet(f"{self.path(name)}/{column}={value}"))

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to a fresh staging folder and read it back, which cuts
        its lineage to the table it was computed from."""
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex[:12]}"
        _writer(df, None).parquet(path)
        return self.spark.read.parquet(path)

    def rewrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Replace the table (or, when partitioned, the partitions ``df``
        holds) with content computed from the table itself, via staging."""
        staged = self.stage(df, name)
        if partition_by:
            self.replace_partitions(name, staged, partition_by)
        else:
            self.overwrite(name, staged)
