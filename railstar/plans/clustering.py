"""Storing the landed events so that searches by station and by date both skip data.

Parquet keeps the least and greatest value of each column, and a search skips what cannot
hold its value.  Sorting by one column serves that column alone.  Here both columns get a
position by their share of the rows, and rows are stored along a Hilbert curve through those
positions: neighbours on the curve are close in both columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railstar import schemas
from railstar.session import new_work_dir
from railstar.sources.tables import landed_events

CLUSTER_COLUMNS = ["stationShortCode", "departureDate"]


def _positions(rows: DataFrame, column: str, cells: int) -> DataFrame:
    """Each value of ``column`` with its cell, 0 to ``cells`` - 1, by the share of rows before it.

    The window is over the distinct values only.
    """
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.orderBy(column))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(column, F.floor((upto - F.col("n") / 2) * cells / total).cast("int")
                         .alias(f"{column}_cell"))


def hilbert_index(x: Column, y: Column, bits: int) -> Column:
    """Place of the cell (x, y) on the Hilbert curve through a grid of 2 ** bits cells a side."""
    index = F.lit(0)
    for bit in reversed(range(bits)):
        right = F.shiftright(x, bit).bitwiseAND(F.lit(1))
        upper = F.shiftright(y, bit).bitwiseAND(F.lit(1))
        index = index * 4 + F.when(right == 1, 3 - upper).otherwise(upper)
        # The lower quarters are turned, so that the curve's ends meet.
        side = (1 << bit) - 1
        low_x, low_y = x.bitwiseAND(F.lit(side)), y.bitwiseAND(F.lit(side))
        x, y = (F.when(upper == 1, low_x).when(right == 1, side - low_y).otherwise(low_y),
                F.when(upper == 1, low_y).when(right == 1, side - low_x).otherwise(low_x))
    return index


def write_clustered(rows: DataFrame, path: str, parts: int = 64, bits: int = 4) -> None:
    """Write all rows, unchanged, as at most ``parts`` files clustered by station and date."""
    cells = rows
    for column in CLUSTER_COLUMNS:
        cells = cells.join(_positions(rows, column, 1 << bits), column)
    place = hilbert_index(*[F.col(f"{c}_cell") for c in CLUSTER_COLUMNS], bits)
    (cells.withColumn("_place", place).repartitionByRange(parts, "_place", *CLUSTER_COLUMNS)
     .sortWithinPartitions("_place", *CLUSTER_COLUMNS).select(*rows.columns).write.parquet(path))


def rows_to_read(stored: DataFrame) -> DataFrame:
    """Per searched value: the rows that have it, and those of all files that may have it."""
    files = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[f(c).alias(f"{name}_{c}") for c in CLUSTER_COLUMNS
          for name, f in (("least", F.min), ("greatest", F.max))]).drop("file")
    found = None
    for column in CLUSTER_COLUMNS:
        values = stored.groupBy(F.col(column).alias("value")).agg(
            F.count(F.lit(1)).alias("matching_rows"))
        # One row per file on the right, so a value meets a bounded number of them.
        read = values.join(F.broadcast(files), F.col("value").between(
            F.col(f"least_{column}"), F.col(f"greatest_{column}")))
        read = read.groupBy("value", "matching_rows").agg(F.sum("rows").alias("rows_read")).select(
            F.lit(column).alias("column_name"), "value", "matching_rows", "rows_read")
        found = read if found is None else found.unionByName(read)
    return found


def clustered_events(spark: SparkSession, tables: str, parts: int = 64) -> DataFrame:
    """Landed events clustered by station and date: the rows each search has to read."""
    path = new_work_dir(spark, "clustered")
    write_clustered(landed_events(spark, tables), path, parts)
    return rows_to_read(spark.read.schema(schemas.LANDED_SCHEMA).parquet(path))
