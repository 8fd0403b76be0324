"""Scans of landed files and stored tables, always with a declared schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railstar import schemas


def scan_json(spark: SparkSession, path: str | list[str],
              schema: T.StructType = schemas.TRAIN_DOC_SCHEMA) -> DataFrame:
    """Read train documents from JSON files.

    A file may hold a single document or a list of them (``multiLine``).  The
    declared schema keeps only the fields the jobs use, so nested fields such
    as ``trainReady`` or ``causes`` are never materialised.
    """
    return spark.read.schema(schema).option("multiLine", True).json(path)


def scan_parquet(spark: SparkSession, path: str | list[str],
                 schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet file or a folder of them as one table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*([path] if isinstance(path, str) else path))


def scan_csv(spark: SparkSession, path: str,
             schema: T.StructType = schemas.STATION_LOOKUP_SCHEMA) -> DataFrame:
    """Read a CSV file with a header line; columns are text.

    Quotes escape quotes, so names with commas or quotes survive, and spaces
    are kept.  An empty unquoted field is NULL while an empty quoted field
    (``""``) is the empty string: the NULL marker is a character that never
    occurs in text, so only a field with no characters at all reads as NULL.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("enforceSchema", False)
            .csv(path))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog."""
    return spark.table(name)


def scanned_path() -> Column:
    """Path of the file a row was read from, in the form that listings use.

    The scan's own path is URL-encoded; a plus sign there stands for itself.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def columns_by_file(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Column names that each Parquet file itself holds, from its footer alone.

    Meant for newly landed files: one small read for each.
    """
    return {path: spark.read.parquet(path).columns for path in paths}


def read_landing(spark: SparkSession, path: str,
                 schema: T.StructType = schemas.FEED_SCHEMA) -> DataFrame:
    """Read landed flat event files (any depth below ``path``), adding where
    each row landed.

    ``source_file`` and ``file_modified_at`` come from the scan's hidden
    ``_metadata`` column, so no per-file driver loop is needed.
    """
    df = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
    return df.select(
        *schema.fieldNames(),
        scanned_path().alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
    )


def list_files(spark: SparkSession, path: str, glob: str = "*.parquet") -> DataFrame:
    """One row per file below ``path``: ``file_path``, ``modified_at``, ``length``.

    Uses the ``binaryFile`` source without selecting ``content``, so file
    bodies are never read.
    """
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True)
            .load(path)
            .select(F.col("path").alias("file_path"),
                    F.col("modificationTime").alias("modified_at"),
                    F.col("length")))


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str,
               column: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; none if end < start."""
    start_d = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end_d = dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = (end_d - start_d).days + 1
    return (spark.range(max(days, 0))
            .select(F.date_add(F.lit(start_d), F.col("id").cast("int")).alias(column)))


def date_spine_between(spark: SparkSession, bounds: DataFrame, start_col: str,
                       end_col: str, column: str = "date") -> DataFrame:
    """Days from ``start_col`` to ``end_col`` of a one-row frame, computed in Spark.

    ``sequence`` would count down when start > end, so an empty range is
    filtered out explicitly.
    """
    return (bounds.where(F.col(start_col) <= F.col(end_col))
            .select(F.explode(F.sequence(F.col(start_col), F.col(end_col))).alias(column)))
