"""Incremental-load operators: watermarks, file logs, parameters, week filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstar.functions import monday_on_or_before, parse_date


def watermark_filter(df: DataFrame, log: DataFrame, date_col: str = "departureDate",
                     log_date_col: str = "latest_data_date") -> DataFrame:
    """Rows dated strictly after the log's watermark; no watermark lets all pass.

    yyyy-MM-dd text sorts like the date, so the text bound reaches the Parquet
    scan, and the parsed-date test keeps the exact semantics.
    """
    w = watermark_value(log, log_date_col)
    if w is None:
        return df
    return df.where((F.col(date_col) > w.isoformat()) & (parse_date(date_col) > F.lit(w)))


def watermark_value(log: DataFrame, date_col: str = "latest_data_date") -> dt.date | None:
    """The watermark as a Python date (one aggregate row to the driver)."""
    return log.agg(F.max(date_col)).first()[0]


def skip_loaded_files(files: DataFrame, log: DataFrame, file_col: str = "file_path",
                      log_file_col: str = "file_path") -> DataFrame:
    """Files whose exact path is absent from the load log; an empty log passes all."""
    logged = log.select(F.col(log_file_col).alias(file_col)).distinct()
    return files.join(logged, file_col, "left_anti")


def landed_file_counts(landed: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Rows per landed file (repeats counted), partially aggregated map-side."""
    return landed.groupBy(F.col(file_col).alias("file_path")).agg(
        F.count(F.lit(1)).alias("new_rows"))


def log_file_load(landed: DataFrame, log: DataFrame, clock: Column | None = None,
                  file_col: str = "source_file") -> DataFrame:
    """One raw-load-log row per landed file not logged yet, with its row count."""
    counts = skip_loaded_files(landed_file_counts(landed, file_col), log)
    return counts.select("file_path",
                         (clock if clock is not None else F.current_timestamp())
                         .cast("timestamp").alias("processed_at"),
                         F.col("new_rows").cast("long"))


def batch_log_row(batch: DataFrame, date_col: str, clock: Column | None = None) -> DataFrame:
    """Typed-layer log row of a batch: run time, newest date, row count."""
    return batch.agg(F.max(date_col).alias("latest_data_date"),
                     F.count(F.lit(1)).alias("new_rows")).select(
        (clock if clock is not None else F.current_timestamp()).cast("timestamp")
        .alias("processed_at"),
        F.col("latest_data_date").cast("date"), F.col("new_rows").cast("long"))


def lookup_parameter(params: DataFrame, name: str, name_col: str = "param_name",
                     value_col: str = "param_value") -> DataFrame:
    """Rows of the parameter table whose name equals ``name`` exactly."""
    return params.where(F.col(name_col) == F.lit(name)).select(value_col)


def parameter_value(params: DataFrame | None, name: str) -> int | None:
    """A parameter's value on the driver (None if the table or row is missing)."""
    if params is None:
        return None
    row = lookup_parameter(params, name).first()
    return None if row is None else row[0]


def previous_week_bounds(as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """Monday and Sunday of the last complete week before ``as_of``."""
    d = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    monday = d - dt.timedelta(days=d.weekday())
    return monday - dt.timedelta(days=7), monday - dt.timedelta(days=1)


def previous_week_filter(df: DataFrame, as_of: dt.date | str | Column,
                         date_col: str = "departureDate") -> DataFrame:
    """Rows whose date lies in the last complete Monday-Sunday week before ``as_of``.

    With a literal date the bounds are literals too, so the filter reaches the
    Parquet scan as a pushed range predicate on the text column.
    """
    if isinstance(as_of, Column):
        m = monday_on_or_before(as_of)
        return df.where(parse_date(date_col).between(F.date_sub(m, 7), F.date_sub(m, 1)))
    lo, hi = previous_week_bounds(as_of)
    # yyyy-MM-dd text sorts like the date, so the text range is pushed to the
    # scan first and the parsed-date test keeps the exact semantics.
    return df.where(F.col(date_col).between(lo.isoformat(), hi.isoformat())
                    & parse_date(date_col).between(F.lit(lo), F.lit(hi)))
