"""Upserts and conditional updates on stored Parquet tables.

Without a transactional table format, both are computed as DataFrames,
staged, and then replace only the affected partitions of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstar.operators.keys import null_safe_condition
from railstar.store import Store


class DuplicateSourceKeyError(ValueError):
    """One batch holds two different rows for the same key."""


def conflicting_keys(source: DataFrame, keys: list[str], batch_cols: list[str] = ()) -> DataFrame:
    """Keys (per batch) that carry more than one distinct row.

    Exact repeats collapse; a key whose rows differ in any column (NULL equal
    to NULL) is a conflict.  Compares the least and greatest row per key in
    one aggregate, so no distinct set per key is materialised.
    """
    value_cols = [c for c in source.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in value_cols])
    grouped = source.groupBy(*batch_cols, *keys).agg(F.min(row).alias("_lo"),
                                                     F.max(row).alias("_hi"))
    return grouped.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(*batch_cols, *keys)


def reject_conflicts(source: DataFrame, keys: list[str], batch_cols: list[str] = ()) -> None:
    """Raise when a batch holds two different rows for one key."""
    bad = conflicting_keys(source, keys, batch_cols).limit(5).collect()
    if bad:
        raise DuplicateSourceKeyError(
            f"batch holds different rows for the same key, e.g. {[r.asDict() for r in bad]}")


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest by the columns ``order``, then by the others.

    Equivalent to applying batches in that order as upserts, since the last
    applied row of a key is the one that remains.  An aggregate of
    ``max(struct(...))``: partial aggregation keeps only one candidate per
    key per task before the shuffle.
    """
    others = [c for c in rows.columns if c not in keys and c not in order]
    return (rows.groupBy(*keys).agg(F.max(F.struct(*order, *others)).alias("_best"))
            .select(*keys, "_best.*").select(*rows.columns))


def merge_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key is not in ``source``, plus every source row:
    matched keys get all columns from the source, new keys are inserted."""
    kept = target.join(source.select(*keys), null_safe_condition(target, source, keys),
                       "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_upsert(store: Store, name: str, source: DataFrame, keys: list[str],
                 partition_by: list[str], check: bool = True) -> None:
    """Upsert ``source`` into a stored table on ``keys``.

    Rejects a source holding different rows for one key (exact repeats
    count once); ``check=False`` skips that for a source already known to
    hold one row per key.  Only partitions that receive source rows are
    read, merged, staged and replaced; a key must therefore map to one
    partition (partition columns derive from it).
    """
    if check:
        source = source.dropDuplicates()
        reject_conflicts(source, keys)
    if not store.exists(name):
        store.replace_partitions(name, source, partition_by)
        return
    columns = store.read(name).columns
    affected = store.read_partitions(name, source.select(*partition_by))
    merged = merge_rows(affected, source.select(*columns), keys)
    store.rewrite(name, merged, partition_by)


def replace_keys(store: Store, name: str, gone: DataFrame, rows: DataFrame, keys: list[str],
                 partition_by: str) -> None:
    """Take every row with a key of ``gone`` out of a stored table and put ``rows`` in.

    ``gone`` holds ``keys`` and ``partition_by``, the column that the table is partitioned
    by; ``rows`` may only bring keys of ``gone``.  Partitions that ``gone`` doesn't name are
    neither read nor written, and one that loses its last row is left empty.
    """
    if not store.exists(name):
        store.replace_partitions(name, rows, [partition_by])
        return
    columns = store.read(name).columns
    touched = store.read_partitions(name, gone.select(partition_by))
    kept = touched.join(gone, null_safe_condition(touched, gone, keys), "left_anti")
    merged = store.stage(kept.unionByName(rows.select(*columns)), name)
    # One row per partition, so both lists are short.
    before, after = ({r[0] for r in df.select(partition_by).distinct().collect()}
                     for df in (touched, merged))
    store.replace_partitions(name, merged, [partition_by])
    for value in before - after:
        store.empty_partition(name, partition_by, value)


def update_where(store: Store, name: str, condition: Column, values: dict[str, Column]) -> None:
    """Set columns to ``values`` on rows meeting ``condition``; other rows and
    columns stay.  Running it twice gives the same table."""
    table = store.read(name)
    updated = table.select(*[
        F.when(condition, values[c]).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
        if c in values else F.col(c)
        for c in table.columns
    ])
    store.rewrite(name, updated)
