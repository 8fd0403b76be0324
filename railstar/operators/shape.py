"""Projection, schema alignment and flattening of nested train documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railstar import schemas
from railstar.functions import parse_date, parse_timestamp, truncate_to_int


def project_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the listed columns, in the listed order."""
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*columns)


def conform_schema(df: DataFrame, schema: T.StructType = schemas.FEED_SCHEMA) -> DataFrame:
    """Align to a target schema: its columns in its order and types; absent
    columns become typed NULLs and all other columns are dropped."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def rename_and_cast(df: DataFrame) -> DataFrame:
    """Feed columns to the typed layer's names and types, without enrichment.

    Dates and times become dates and UTC instants, numbers become ints (the
    reported delay is truncated), text passes unchanged and the feed's own
    ``commercialStop`` is kept.  One ``select``, so it fuses with whatever
    follows into one generated stage.
    """
    return df.select(*typed_columns())


def typed_column_map() -> dict[str, Column]:
    """The typed-layer projection of the 15 feed columns, by output name."""
    return {
        "cancelled": F.col("cancelled"),
        "departure_date": parse_date("departureDate"),
        "train_number": F.col("trainNumber").cast("int"),
        "train_category": F.col("trainCategory"),
        "train_type": F.col("trainType"),
        "commuter_line_id": F.col("commuterLineID"),
        "station_short_code": F.col("stationShortCode"),
        "train_stopping": F.col("trainStopping"),
        "commercial_stop": F.col("commercialStop"),
        "event_type": F.col("type"),
        "scheduled_time": parse_timestamp("scheduledTime"),
        "actual_time": parse_timestamp("actualTime"),
        "difference_in_minutes": truncate_to_int("differenceInMinutes"),
        "operator_uic_code": F.col("operatorUICCode").cast("int"),
        "operator_short_code": F.col("operatorShortCode"),
    }


def typed_columns() -> list[Column]:
    """The typed-layer projection of the 15 feed columns, in layer order."""
    return [c.alias(name) for name, c in typed_column_map().items()]


def _stop_fields(array_col: str, available: set[str]) -> list[Column]:
    """Element fields as event columns; fields absent from the element type are NULL."""
    out = []
    for name in schemas.STOP_LEVEL_COLUMNS:
        target = schemas.FEED_SCHEMA[name].dataType
        value = F.col(f"_stop.{name}") if name in available else F.lit(None)
        out.append(value.cast(target).alias(name))
    return out


def _element_names(df: DataFrame, array_col: str) -> set[str]:
    element = df.schema[array_col].dataType.elementType
    return set(element.fieldNames())


def flatten_records(docs: DataFrame, array_col: str = "timeTableRows",
                    outer: bool = False) -> DataFrame:
    """One flat 15-column event row per element of each document's array.

    The seven train-level fields repeat on every row; stop fields come from
    the element, so ``cancelled`` is the stop's flag (the child wins on a name
    clash).  With ``outer`` a document whose array is empty or NULL gives one
    row with NULL stop fields; otherwise it gives none.  ``explode`` runs
    per row inside the scan's stage, with no shuffle.
    """
    available = _element_names(docs, array_col)
    explode = F.explode_outer if outer else F.explode
    exploded = docs.select(*schemas.TRAIN_LEVEL_COLUMNS, explode(array_col).alias("_stop"))
    flat = exploded.select(
        *schemas.TRAIN_LEVEL_COLUMNS, *_stop_fields(array_col, available))
    return conform_schema(flat, schemas.FEED_SCHEMA)


def flatten_records_outer(docs: DataFrame, array_col: str = "timeTableRows") -> DataFrame:
    """Like :func:`flatten_records` but keeps a childless document as one row."""
    return flatten_records(docs, array_col, outer=True)


def expand_struct(df: DataFrame, struct_col: str, fields: list[str],
                  keep: list[str] | None = None) -> DataFrame:
    """Lift chosen nested fields to top-level columns; on a name clash the
    nested field wins over a kept top-level column."""
    keep = [c for c in (keep or []) if c not in fields]
    return df.select(*keep, *[F.col(f"{struct_col}.{f}").alias(f) for f in fields])


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; a column
    missing from a batch is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
