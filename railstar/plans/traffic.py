"""Reports on how trains meet: the train ahead at a station, journeys with changes, punctuality.

All work on the current version of each event (``current_events``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railstar.functions import month_start, parse_date, parse_timestamp
from railstar.plans import sql_parts as q
from railstar.plans.reports import (
    CURRENT_EVENTS_SQL,
    LATE_MINUTES,
    RUN_KEY,
    current_events,
)
from railstar.session import new_work_dir, shared_dir
from railstar.sources.tables import landed_events

# ---------------------------------------------------------------- the train ahead

# What identifies and orders departures of one station: the later one is the greater.
_DEPARTURE = ["actual_time", "scheduled_time", "train_number", "departure_date"]


def _with_other_run(departures: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``other``: the last departure before this one that is of another run.

    Along the order of departures, ``other`` changes only where the run does; there it is
    the row just before, and it holds until the next change.
    """
    order = Window.partitionBy(*keys).orderBy(*_DEPARTURE)
    before = F.lag("self").over(order)
    new_run = before.isNotNull() & ~_same_run(before, F.col("self"))
    return departures.withColumn("_change", F.when(new_run, before)).withColumn(
        "other", F.last("_change", ignorenulls=True).over(order)).drop("_change")


def _same_run(a: Column, b: Column) -> Column:
    return ((a["departure_date"] == b["departure_date"])
            & (a["train_number"] == b["train_number"]))


def _last_before(keys: list[str], moment: str) -> Column:
    """The last departure, and the last of another run than that, before ``moment``."""
    earlier = Window.partitionBy(*keys).orderBy(moment).rangeBetween(
        Window.unboundedPreceding, -1)
    return F.max(F.struct("self", "other")).over(earlier)


def trains_ahead(departures: DataFrame, span_minutes: int = 60) -> DataFrame:
    """Add ``ahead``: the last departure of another run from the same station, strictly earlier.

    ``departures`` has ``station_short_code``, the columns of ``_DEPARTURE`` and ``delay``.
    A station's departures are dealt out by spans of time, so that a busy station is the work
    of many tasks.  Before a span's first departures, the train ahead is among the last two
    runs of the spans before it; only those two rows of each span are compared across spans.
    """
    span, station = ["station_short_code", "span"], ["station_short_code"]
    rows = departures.withColumn("self", F.struct(*_DEPARTURE, "delay")).withColumn(
        "span", F.floor(F.unix_seconds("actual_time") / (60 * span_minutes)))
    rows = _with_other_run(rows, span).withColumn("moment", F.unix_micros("actual_time"))
    rows = rows.withColumn("within", _last_before(span, "moment"))

    last = rows.groupBy(*span).agg(F.max(F.struct("self", "other")).alias("last"))
    two = (last.select(*span, F.explode(F.array("last.self", "last.other")).alias("self"))
           .where(F.col("self").isNotNull()).select("*", "self.*"))
    carried = (_with_other_run(two, station).withColumn("earlier", _last_before(station, "span"))
               .groupBy(*span).agg(F.first("earlier").alias("earlier")))
    found = rows.join(carried, span)
    own = F.col("self")

    def of_other_run(pair: str) -> Column:
        return F.when(_same_run(F.col(f"{pair}.self"), own), F.col(f"{pair}.other")).otherwise(
            F.col(f"{pair}.self"))

    ahead = F.coalesce(of_other_run("within"), of_other_run("earlier"))
    return found.select(*departures.columns, ahead.alias("ahead"))


def actual_departures(events: DataFrame) -> DataFrame:
    """Departures that took place, with their reported delay."""
    rows = events.where((F.col("type") == "DEPARTURE") & ~F.col("cancelled")
                        & F.col("actualTime").isNotNull())
    return rows.select(parse_date("departureDate").alias("departure_date"),
                       F.col("trainNumber").alias("train_number"),
                       F.col("stationShortCode").alias("station_short_code"),
                       parse_timestamp("scheduledTime").alias("scheduled_time"),
                       parse_timestamp("actualTime").alias("actual_time"),
                       F.col("differenceInMinutes").alias("delay"))


def delay_of_train_ahead(spark: SparkSession, tables: str) -> DataFrame:
    """Each departure with the delay of the last train that left the station before it."""
    found = trains_ahead(actual_departures(current_events(landed_events(spark, tables))))
    return found.select(
        "departure_date", "train_number", "station_short_code", "scheduled_time", "actual_time",
        "delay", *[F.col(f"ahead.{c}").alias(f"ahead_{c}")
                   for c in ("departure_date", "train_number", "actual_time", "delay")])


TRAIN_AHEAD_SQL = f"""WITH {CURRENT_EVENTS_SQL},
d AS (SELECT CAST(departureDate AS DATE) AS departure_date, trainNumber AS train_number,
             stationShortCode AS station_short_code, {q.ts('scheduledTime')} AS scheduled_time,
             {q.ts('actualTime')} AS actual_time, differenceInMinutes AS delay
      FROM current WHERE "type" = 'DEPARTURE' AND NOT cancelled AND actualTime IS NOT NULL),
a AS (SELECT d.*, max(struct_pack(t := o.actual_time, s := o.scheduled_time, n := o.train_number,
                                  d := o.departure_date, delay := coalesce(o.delay, -1e9))) AS ahead
      FROM d LEFT JOIN d o ON o.station_short_code = d.station_short_code AND o.actual_time < d.actual_time
           AND (o.departure_date <> d.departure_date OR o.train_number <> d.train_number)
      GROUP BY ALL)
SELECT departure_date, train_number, station_short_code, scheduled_time, actual_time, delay,
       ahead.d AS ahead_departure_date, ahead.n AS ahead_train_number, ahead.t AS ahead_actual_time,
       nullif(ahead.delay, -1e9) AS ahead_delay FROM a"""


# ---------------------------------------------------------------- journeys

def reachable_stations(stops: DataFrame, origin: Column, start: Column) -> DataFrame:
    """(station, arrival): the earliest time a passenger can be at each station.

    ``stops`` are timetable events with ``run``, ``station``, ``time`` and ``boards`` (true
    where passengers get on, false where they get off).  The passenger is at ``origin`` at
    ``start``, may board any later departure without a minimum time for the change, and
    leaves at any later stop of the run.

    Each round takes one more ride, from stations whose arrival improved in the round before
    and only on runs that can now be boarded earlier than before.  It ends when no arrival
    improves.  Rounds grow with the number of changes, not with the number of events.
    """
    spark = stops.sparkSession
    shared_dir(spark)
    path = new_work_dir(spark, "stops")
    stops.where(F.col("time") >= start).write.parquet(path)
    stops = spark.read.parquet(path)
    boards = stops.where("boards").select("run", "station", "time")
    leaves = stops.where("NOT boards").select("run", "station", "time")
    reached = spark.range(1).select(origin.alias("station"), start.alias("arrival")).checkpoint()
    improved = reached
    boarded = None
    while not improved.isEmpty():
        rides = (boards.join(improved, "station").where(F.col("time") >= F.col("arrival"))
                 .groupBy("run").agg(F.min("time").alias("since")))
        if boarded is None:
            boarded = earlier = rides.checkpoint()
        else:
            known = boarded.withColumnRenamed("since", "known")
            earlier = (rides.join(known, "run", "left")
                       .where(F.col("known").isNull() | (F.col("since") < F.col("known")))
                       .select("run", "since")).checkpoint()
            boarded = boarded.unionByName(earlier).groupBy("run").agg(
                F.min("since").alias("since")).checkpoint()
        found = (leaves.join(earlier, "run").where(F.col("time") > F.col("since"))
                 .groupBy("station").agg(F.min("time").alias("arrival")))
        known = reached.withColumnRenamed("arrival", "known")
        improved = (found.join(known, "station", "left")
                    .where(F.col("known").isNull() | (F.col("arrival") < F.col("known")))
                    .select("station", "arrival")).checkpoint()
        reached = reached.unionByName(improved).groupBy("station").agg(
            F.min("arrival").alias("arrival")).checkpoint()
    return reached


def earliest_arrivals(spark: SparkSession, tables: str, origin: str | None = None,
                      start: str = "2025-03-03T05:00:00Z") -> DataFrame:
    """Earliest arrival at every station for a passenger who is at ``origin`` at ``start``.

    Counts scheduled times of stops that passengers may use.  Without ``origin`` the journey
    begins at the station with the most landed rows.
    """
    landed = landed_events(spark, tables)
    if origin is None:
        rows = landed.groupBy("stationShortCode").agg(F.count(F.lit(1)).alias("n"))
        origin = rows.orderBy(F.desc("n"), "stationShortCode").first()
        if origin is None:
            return spark.createDataFrame([], "station_short_code string, earliest_arrival timestamp")
        origin = origin[0]
    stops = current_events(landed).where(F.col("commercialStop") & ~F.col("cancelled")).select(
        F.struct(*RUN_KEY).alias("run"), F.col("stationShortCode").alias("station"),
        parse_timestamp("scheduledTime").alias("time"), (F.col("type") == "DEPARTURE").alias("boards"))
    found = reachable_stations(stops, F.lit(origin), F.lit(start).cast("timestamp"))
    return found.select(F.col("station").alias("station_short_code"),
                        F.col("arrival").alias("earliest_arrival"))


# ---------------------------------------------------------------- punctuality with all totals

PUNCTUALITY_LEVELS = {"station_short_code": "all_stations", "operator_short_code": "all_operators",
                      "month": "all_months"}


def punctuality_cube(events: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Arrivals, late arrivals and mean delay for each station, operator and month, and all totals.

    A column that a total covers is NULL and its flag (``all_stations`` and so on) is true,
    which tells it from a code that is NULL itself.  Rows are summed per station, operator
    and month first, so the eight levels are made from those sums, not from events.
    """
    delay = F.col("differenceInMinutes")
    sums = events.where(F.col("type") == "ARRIVAL").groupBy(
        F.col("stationShortCode").alias("station_short_code"),
        F.col("operatorShortCode").alias("operator_short_code"),
        month_start(parse_date("departureDate")).alias("month")).agg(
            F.count(F.lit(1)).alias("arrivals"), F.count(delay).alias("reported"),
            F.count(F.when(delay >= late_minutes, 1)).alias("late"), F.sum(delay).alias("minutes"))
    flags = [(F.grouping(c) == 1).alias(flag) for c, flag in PUNCTUALITY_LEVELS.items()]
    totals = sums.cube(*PUNCTUALITY_LEVELS).agg(
        *flags, *[F.sum(c).alias(c) for c in ("arrivals", "reported", "late", "minutes")])
    # Without any arrival the grand total is still one row.
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("arrivals", "reported", "late")]
    return totals.select(*PUNCTUALITY_LEVELS, *PUNCTUALITY_LEVELS.values(), *counts,
                         F.try_divide("minutes", "reported").alias("mean_delay"))


def punctuality_totals(spark: SparkSession, tables: str, late_minutes: int = LATE_MINUTES
                       ) -> DataFrame:
    """Punctuality of arrivals per station, operator and month, with every subtotal."""
    return punctuality_cube(current_events(landed_events(spark, tables)), late_minutes)


PUNCTUALITY_TOTALS_SQL = f"""WITH {CURRENT_EVENTS_SQL},
a AS (SELECT stationShortCode AS station_short_code, operatorShortCode AS operator_short_code,
             CAST(date_trunc('month', CAST(departureDate AS DATE)) AS DATE) AS month,
             differenceInMinutes AS delay FROM current WHERE "type" = 'ARRIVAL')
SELECT station_short_code, operator_short_code, month, grouping(station_short_code) = 1 AS all_stations,
       grouping(operator_short_code) = 1 AS all_operators, grouping(month) = 1 AS all_months,
       count(*) AS arrivals, count(delay) AS reported,
       count(*) FILTER (WHERE delay >= {LATE_MINUTES}) AS late, avg(delay) AS mean_delay
FROM a GROUP BY CUBE (station_short_code, operator_short_code, month)"""
