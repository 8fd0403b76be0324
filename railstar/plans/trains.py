"""What is known of each train over time: the attributes it ran under, and where it ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railstar.functions import parse_date
from railstar.session import new_work_dir
from railstar.sources.tables import landed_events
from railstar.store import Store

# Attributes of a train that may change from one departure date to another.
ATTRIBUTES = ["train_category", "train_type", "commuter_line_id"]


def attribute_periods(landed: DataFrame) -> DataFrame:
    """One row per train and period in which its attributes held.

    A departure date has the attributes of the row that landed last for it; if that file's
    rows differ, of the greatest row.  Neighbouring dates with equal attributes (NULL equal to
    NULL) form a period.  It ends the day before the next begins, and the last one is open
    (``valid_to`` is NULL).  ``events`` counts landed rows.

    Rows collapse to one per train and date before any window, so a window sees at most one
    row per day of one train.
    """
    days = landed.groupBy(F.col("trainNumber").cast("int").alias("train_number"),
                          parse_date("departureDate").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.max(F.struct("file_modified_at", "source_file", F.struct(
            F.col("trainCategory").alias("train_category"), F.col("trainType").alias("train_type"),
            F.col("commuterLineID").alias("commuter_line_id")).alias("held"))).alias("last"))
    train = Window.partitionBy("train_number").orderBy("day")
    held = F.col("last.held")
    # Before a train's first day there is no struct at all, which differs from one of NULLs.
    changed = (~F.lag(held).over(train).eqNullSafe(held)).cast("int")
    periods = (days.select("train_number", "day", "events", held.alias("held"),
                           changed.alias("changed"))
               .withColumn("period", F.sum("changed").over(train))
               .groupBy("train_number", "period").agg(
                   F.min("day").alias("valid_from"), F.first("held").alias("held"),
                   F.sum("events").alias("events")))
    following = F.lead("valid_from").over(Window.partitionBy("train_number").orderBy("period"))
    return periods.select("train_number", "valid_from", F.date_sub(following, 1).alias("valid_to"),
                          "held.*", "events")


def with_attributes_of_day(landed: DataFrame, periods: DataFrame) -> DataFrame:
    """Add to each landed row the attributes that its train had on its departure date."""
    day = parse_date("departureDate")
    held = (landed["trainNumber"].cast("int") == periods["train_number"]) & (
        day >= periods["valid_from"]) & (periods["valid_to"].isNull() | (day <= periods["valid_to"]))
    return landed.join(periods.select("train_number", "valid_from", "valid_to", *ATTRIBUTES), held)


def train_history(spark: SparkSession, tables: str) -> DataFrame:
    """Train attributes with the periods in which they held."""
    return attribute_periods(landed_events(spark, tables))


def superseded_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed file: rows whose train attributes are not those that held on their day.

    Such rows landed before a correction of the train's category, type or line; reports that
    take the attributes from the event rows count them under the old ones.
    """
    landed = landed_events(spark, tables)
    rows = with_attributes_of_day(landed, attribute_periods(landed))
    as_landed = F.struct("trainCategory", "trainType", "commuterLineID")
    return (rows.where(~as_landed.eqNullSafe(F.struct(*ATTRIBUTES))).groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("superseded_rows"),
                 F.count_distinct("train_number").alias("trains")))


TRAIN_HISTORY_SQL = """
WITH d AS (SELECT CAST(trainNumber AS INTEGER) AS train_number, CAST(departureDate AS DATE) AS day,
                  trainCategory, trainType, commuterLineID,
                  count(*) OVER (PARTITION BY trainNumber, departureDate) AS n,
                  row_number() OVER (PARTITION BY trainNumber, departureDate
                      ORDER BY file_modified_at DESC, source_file DESC, trainCategory DESC NULLS LAST,
                               trainType DESC NULLS LAST, commuterLineID DESC NULLS LAST) AS rn
           FROM timetable_events),
c AS (SELECT *, row_number() OVER w = 1
             OR trainCategory IS DISTINCT FROM lag(trainCategory) OVER w
             OR trainType IS DISTINCT FROM lag(trainType) OVER w
             OR commuterLineID IS DISTINCT FROM lag(commuterLineID) OVER w AS changed
      FROM d WHERE rn = 1 WINDOW w AS (PARTITION BY train_number ORDER BY day)),
p AS (SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY train_number ORDER BY day) AS period FROM c),
g AS (SELECT train_number, min(day) AS valid_from, any_value(trainCategory) AS train_category,
             any_value(trainType) AS train_type, any_value(commuterLineID) AS commuter_line_id,
             CAST(sum(n) AS BIGINT) AS events FROM p GROUP BY train_number, period)
SELECT *, CAST(lead(valid_from) OVER (PARTITION BY train_number ORDER BY valid_from) - 1 AS DATE) AS valid_to
FROM g"""

SUPERSEDED_ATTRIBUTES_SQL = f"""WITH h AS ({TRAIN_HISTORY_SQL})
SELECT source_file, count(*) AS superseded_rows, count(DISTINCT trainNumber) AS trains
FROM timetable_events e JOIN h ON h.train_number = e.trainNumber
 AND CAST(e.departureDate AS DATE) BETWEEN h.valid_from AND coalesce(h.valid_to, DATE '9999-12-31')
WHERE trainCategory IS DISTINCT FROM train_category OR trainType IS DISTINCT FROM train_type
   OR commuterLineID IS DISTINCT FROM commuter_line_id
GROUP BY source_file"""


# ---------------------------------------------------------------- distinct trains of any period

# Log2 of a sketch's registers: a standard error of 0.8 %.  Few trains take far less room.
SKETCH_SIZE = 14


def store_train_sketches(store: Store, landed: DataFrame) -> None:
    """Keep one sketch of the train numbers seen per station and departure date, by month."""
    day = parse_date("departureDate")
    sketches = landed.groupBy(F.col("stationShortCode").alias("station_short_code"),
                              day.alias("date")).agg(
        F.hll_sketch_agg("trainNumber", SKETCH_SIZE).alias("trains"))
    store.replace_partitions("train_sketches", sketches.withColumn("month", F.trunc("date", "month")),
                             ["month"])


def distinct_trains(store: Store, first: str, last: str) -> DataFrame:
    """Distinct trains per station from ``first`` to ``last``, both included, by merging the
    stored sketches; events aren't read again."""
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    # The bounds on the month keep the other months' files closed.
    days = store.read("train_sketches").where(
        F.col("month").between(F.trunc(first, "month"), last) & F.col("date").between(first, last))
    return days.groupBy("station_short_code").agg(
        F.hll_sketch_estimate(F.hll_union_agg("trains")).alias("trains"))


def trains_in_period(spark: SparkSession, tables: str, first: str = "2025-02-10",
                     last: str = "2025-06-20") -> DataFrame:
    """Approximate distinct trains per station over a span of days, from daily sketches."""
    store = Store(spark, new_work_dir(spark, "train-sketches"))
    store_train_sketches(store, landed_events(spark, tables))
    return distinct_trains(store, first, last)
