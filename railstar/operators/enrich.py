"""Typed-layer enrichment: delay imputation, hashed event key, event hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstar import schemas
from railstar.functions import (
    default_flag,
    event_hour,
    minutes_between,
    natural_key_hash,
    parse_timestamp,
    round_half_even_ratio,
    seconds_between,
    truncate_to_int,
)
from railstar.operators.shape import typed_column_map


def _feed_seconds() -> Column:
    """Whole epoch seconds of actualTime minus scheduledTime, from feed text."""
    return seconds_between(parse_timestamp("actualTime"), parse_timestamp("scheduledTime"))


def mean_delay_stats(feed: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Mean delay of a batch (or of each group of ``group_cols``).

    Over rows having both times: ``rows_used``, ``mean_minutes`` (average of
    seconds / 60, NULL when none) and ``mean_delay`` (that mean rounded half
    to even, computed exactly on integers; 0 when none).  Reported delays do
    not enter.  A plain aggregate, so partial sums are combined map-side.
    """
    s = _feed_seconds()
    group_cols = group_cols or []
    agg = (feed.groupBy(*group_cols) if group_cols else feed).agg(
        F.count(s).alias("rows_used"), F.sum(s).alias("_sum_s"))
    return agg.select(
        *group_cols,
        "rows_used",
        F.when(F.col("rows_used") > 0,
               F.col("_sum_s").cast("double") / (F.col("rows_used") * 60)).alias("mean_minutes"),
        F.when(F.col("rows_used") > 0,
               round_half_even_ratio(F.col("_sum_s"), F.col("rows_used") * 60))
         .otherwise(F.lit(0)).cast("int").alias("mean_delay"),
    )


def batch_mean_delay(feed: DataFrame) -> Column:
    """The batch mean as a scalar-subquery column, kept inside the plan.

    Spark runs the one-row aggregate once and inlines its value, so the
    imputation never needs a cross join or a driver round trip.
    """
    return mean_delay_stats(feed).select("mean_delay").scalar()


def imputed_delay(mean: Column) -> Column:
    """Reported delay (truncated), else the rounded time difference, else ``mean``."""
    return F.coalesce(
        truncate_to_int("differenceInMinutes"),
        minutes_between(parse_timestamp("actualTime"), parse_timestamp("scheduledTime")),
        mean,
    ).cast("int")


def impute_delay(feed: DataFrame, batch_cols: list[str] | None = None) -> DataFrame:
    """Add ``difference_in_minutes``: reported, else derived, else the batch mean.

    With ``batch_cols`` each group (e.g. each landed file) is its own batch
    with its own mean; the per-group means are a small aggregate joined back
    on those columns.  Without, the whole frame is one batch.
    """
    if not batch_cols:
        return feed.withColumn("difference_in_minutes", imputed_delay(batch_mean_delay(feed)))
    means = mean_delay_stats(feed, batch_cols).select(
        *batch_cols, F.col("mean_delay").alias("_batch_mean"))
    return (feed.join(F.broadcast(means), batch_cols, "left")
            .withColumn("difference_in_minutes", imputed_delay(F.col("_batch_mean")))
            .drop("_batch_mean"))


def silver_columns(mean: Column, stop_flag_source: str = "train_stopping") -> list[Column]:
    """Typed and enriched columns of the silver layer, in layer order.

    ``stop_flag_source='train_stopping'`` sets ``commercial_stop`` from the
    train-stopping flag with NULL as false, which is what the typed layer has
    always stored; ``'commercial_stop'`` keeps the feed's own flag instead.
    """
    typed = typed_column_map()
    if stop_flag_source == "train_stopping":
        typed["commercial_stop"] = default_flag("trainStopping")
    elif stop_flag_source != "commercial_stop":
        raise ValueError(f"unknown stop_flag_source {stop_flag_source!r}")
    typed["difference_in_minutes"] = imputed_delay(mean)
    out = [typed[c].alias(c) for c in schemas.TYPED_COLUMNS]
    scheduled, actual = parse_timestamp("scheduledTime"), parse_timestamp("actualTime")
    out.append(natural_key_hash("trainNumber", "stationShortCode", "type",
                                scheduled).alias("event_nk"))
    out.append(event_hour(actual, scheduled).alias("actual_hour"))
    return out


def to_silver(feed: DataFrame, batch_cols: list[str] | None = None,
              stop_flag_source: str = "train_stopping", keep: list[str] = ()) -> DataFrame:
    """Feed rows to typed silver rows (17 columns), one output row per input row.

    The batch is the whole frame, or each group of ``batch_cols``, for the
    mean that fills delays.  ``keep`` carries extra input columns through.
    """
    if batch_cols:
        means = mean_delay_stats(feed, batch_cols).select(
            *batch_cols, F.col("mean_delay").alias("_batch_mean"))
        # One row per batch, while a shuffle would gather each batch's rows in one task.
        joined = feed.join(F.broadcast(means), batch_cols, "left")
        return joined.select(*silver_columns(F.col("_batch_mean"), stop_flag_source), *keep)
    return feed.select(*silver_columns(batch_mean_delay(feed), stop_flag_source), *keep)
