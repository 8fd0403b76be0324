"""Readers for the named tables of a data folder (``<folder>/<name>.parquet``).

Each reader declares the table's schema, so a scan never infers types and
prunes to the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railstar import schemas
from railstar.sources.files import columns_by_file, list_files, scan_parquet

# Declared schema of every named input table.
TABLE_SCHEMAS = {
    "timetable_events": schemas.LANDED_SCHEMA,
    "train_runs": None,  # nested; read with the schema of the job that uses it
    "station_points": schemas.STATION_POINTS_SCHEMA,
    "bronze_load_log": schemas.BRONZE_LOG_SCHEMA,
    "silver_load_log": schemas.SILVER_LOG_SCHEMA,
    "job_parameters": schemas.PARAMETERS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return scan_parquet(spark, table_path(folder, name), schema or TABLE_SCHEMAS.get(name))


def landed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Flat timetable events with the file each row landed in."""
    return read_table(spark, folder, "timetable_events")


def landed_columns(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The columns that each file of the landed events itself holds."""
    files = list_files(spark, table_path(folder, "timetable_events")).select("file_path")
    return columns_by_file(spark, [r.file_path for r in files.collect()])


def train_documents(spark: SparkSession, folder: str,
                    schema=schemas.TRAIN_DOC_SCHEMA) -> DataFrame:
    """Nested train documents, pruned to the fields of ``schema``."""
    return read_table(spark, folder, "train_runs", schema)


def station_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_points")


def bronze_load_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bronze_load_log")


def silver_load_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "silver_load_log")


def job_parameters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_parameters")
