"""Surrogate keys: consecutive ids 1..N in a total key order, computed in parallel.

A plain ``row_number()`` over an unpartitioned window moves every row into
one task.  Here rows are range-partitioned on the key order, each task numbers
its own slice, and a per-partition offset (one row per partition, so its size
is bounded by the partition count) shifts the local positions into global ids.
The numbered frame is checkpointed to the shared folder, so a lost executor
cannot renumber rows on recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railstar.session import shared_dir

# monotonically_increasing_id() keeps the partition index above bit 33.
_POSITION_BITS = 33


def key_order(columns: list[str]) -> list[Column]:
    """Ascending order on ``columns`` with NULL before any value."""
    return [F.col(c).asc_nulls_first() for c in columns]


def assign_surrogate_keys(df: DataFrame, order: list[Column], id_col: str,
                          start: Column | int = 0, id_type: str = "int") -> DataFrame:
    """Add ``id_col`` = start + 1 .. start + N following ``order``.

    ``order`` must be a total order over the rows (e.g. the distinct key
    columns); ``start`` may be a scalar-subquery column such as the current
    greatest id of a dimension.
    """
    shared_dir(df.sparkSession)
    start_col = start if isinstance(start, Column) else F.lit(start)
    ranged = (df.repartitionByRange(*order)
              .sortWithinPartitions(*order)
              .withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint())
    part = F.shiftright(F.col("_rid"), _POSITION_BITS)
    pos = F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.select(
        *[c for c in df.columns],
        (start_col + F.col("_off") + pos + 1).cast(id_type).alias(id_col),
    )


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition with NULL equal to NULL on every key column."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def new_members(members: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Members not yet in ``existing``, keys compared with NULL equal to NULL."""
    return members.join(existing.select(*keys), null_safe_condition(members, existing, keys),
                        "left_anti")


def continue_surrogate_keys(members: DataFrame, existing: DataFrame, keys: list[str],
                            id_col: str, arrival_col: str | None = None) -> DataFrame:
    """Number members missing from ``existing`` from its greatest id + 1, in key
    order; existing ids are never touched.  Returns only the new members.

    With ``arrival_col`` (the position of the file a row came in) members
    are numbered by the first file that brings them, then by key: exactly
    the ids that processing the files one at a time would give.
    """
    if arrival_col:
        distinct = members.groupBy(*keys).agg(F.min(arrival_col).alias("_arrival"))
        order = [F.col("_arrival").asc()] + key_order(keys)
    else:
        distinct = members.select(*keys).distinct()
        order = key_order(keys)
    fresh = new_members(distinct, existing, keys)
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_base")).scalar()
    return assign_surrogate_keys(fresh, order, id_col, start=base).select(*keys, id_col)
