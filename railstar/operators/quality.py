"""Guards and profiles: column checks, emptiness, batch profiles, top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstar import schemas
from railstar.functions import parse_date


class ColumnMismatchError(ValueError):
    """A batch's column names do not match the feed columns."""


class EmptyBatchError(ValueError):
    """A load found no rows to write."""


def column_report(actual: list[str], expected: list[str] = schemas.FEED_COLUMNS
                  ) -> list[tuple[str, str]]:
    """(name, status) for the union of names: ``ok``, ``missing`` or ``extra``.

    Names compare exactly; order and types are ignored.  Expected names come
    first in feed order, then extra names in frame order.
    """
    actual_set, expected_set = set(actual), set(expected)
    rows = [(c, "ok" if c in actual_set else "missing") for c in expected]
    rows += [(c, "extra") for c in actual if c not in expected_set]
    return rows


def check_columns(df: DataFrame, expected: list[str] = schemas.FEED_COLUMNS) -> DataFrame:
    """The column report of ``df`` as a two-column frame (column_name, status)."""
    rows = column_report(df.columns, expected)
    return df.sparkSession.createDataFrame(rows, "column_name string, status string")


def require_columns(df: DataFrame, expected: list[str] = schemas.FEED_COLUMNS,
                    allowed_extra: list[str] = ()) -> DataFrame:
    """Pass ``df`` through if its names equal the feed columns as a set (plus the
    allowed extras); otherwise raise, naming missing and extra columns."""
    report = column_report(df.columns, expected)
    missing = [c for c, s in report if s == "missing"]
    extra = [c for c, s in report if s == "extra" and c not in set(allowed_extra)]
    if missing or extra:
        raise ColumnMismatchError(f"column check failed: missing={missing} extra={extra}")
    return df


def file_column_report(by_file: dict[str, list[str]], expected: list[str] = schemas.FEED_COLUMNS
                       ) -> list[tuple[str, str]]:
    """The column report of several files: a name is ``missing`` if any file
    lacks it and ``extra`` if any file has it beyond the expected ones."""
    status: dict[str, str] = {}
    for columns in by_file.values():
        for name, found in column_report(columns, expected):
            if status.get(name) != "missing":
                status[name] = found
    return list(status.items())


def require_file_columns(by_file: dict[str, list[str]], allowed_extra: list[str] = ()) -> None:
    """Raise if any file's own columns differ from the feed columns, naming them."""
    report = file_column_report(by_file)
    missing = [c for c, s in report if s == "missing"]
    extra = [c for c, s in report if s == "extra" and c not in set(allowed_extra)]
    if missing or extra:
        raise ColumnMismatchError(f"column check failed: missing={missing} extra={extra}")


def require_non_empty(df: DataFrame, what: str = "batch") -> DataFrame:
    """Raise when ``df`` has no rows (reads at most one row)."""
    if df.isEmpty():
        raise EmptyBatchError(f"{what} has no rows")
    return df


def profile_batch(landed: DataFrame, file_col: str = "source_file",
                  date_col: str = "departureDate") -> DataFrame:
    """Per landed file: rows, the feed's column count, first and last date.

    One hash aggregate with map-side partial aggregation, so a huge file is
    counted in parallel by every task holding a piece of it.
    """
    d = parse_date(date_col)
    return (landed.groupBy(F.col(file_col).alias("source_file"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min(d).alias("first_date"),
                 F.max(d).alias("last_date"))
            .select("source_file", "n_rows",
                    F.lit(len(schemas.FEED_COLUMNS)).cast("int").alias("n_columns"),
                    "first_date", "last_date"))


def distinct_members(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of ``columns``; NULL counts as a value."""
    return df.select(*columns).distinct()


def high_water_mark(df: DataFrame, column: str | Column) -> Column:
    """Aggregate expression for the greatest value (NULL on empty input)."""
    return F.max(column)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under a total order (add tie-breakers to ``order``).

    Spark plans this as TakeOrderedAndProject: each task keeps its own k best
    and only those reach the final merge.
    """
    return df.orderBy(*order).limit(k)


def limit_rows(df: DataFrame, n: int, order: list[Column] | None = None) -> DataFrame:
    """First ``n`` rows, or the first under ``order`` (use a descending order
    for the last rows)."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)
