"""Models learned from the events with Spark ML: arrival delay and the risk
that a scheduled stop is cancelled.

Features are categorical (station, hour, weekday, operator, train category
and type, month), indexed and one-hot encoded; both models are linear
(least squares and logistic regression), which Spark fits with distributed
aggregations over the rows, so training scales with the cluster.
Evaluation holds out whole train runs, chosen by a hash of the run key, so
every run is used wholly for either fitting or scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.functions import parse_date, parse_timestamp, utc_hour
from railstar.plans.reports import current_events
from railstar.session import shared_dir
from railstar.sources.tables import landed_events

DELAY_FEATURES = ["station", "hour", "weekday", "operator", "category"]
CANCEL_FEATURES = ["station", "hour", "weekday", "month", "operator", "category", "train_type"]


def event_features(events: DataFrame) -> DataFrame:
    """Categorical features of each event, as text, plus identifying columns."""
    sched = parse_timestamp("scheduledTime")
    dep = parse_date("departureDate")
    return events.select(
        dep.alias("departure_date"), F.col("trainNumber").alias("train_number"),
        F.col("stationShortCode").alias("station_short_code"),
        F.col("type").alias("event_type"), sched.alias("scheduled_time"),
        F.col("differenceInMinutes").alias("reported_delay"),
        F.col("cancelled").cast("double").alias("cancelled"),
        F.coalesce(F.col("stationShortCode"), F.lit("?")).alias("station"),
        F.coalesce(utc_hour(sched).cast("string"), F.lit("?")).alias("hour"),
        F.coalesce(F.dayofweek(dep).cast("string"), F.lit("?")).alias("weekday"),
        F.coalesce(F.month(dep).cast("string"), F.lit("?")).alias("month"),
        F.coalesce(F.col("operatorShortCode"), F.lit("?")).alias("operator"),
        F.coalesce(F.col("trainCategory"), F.lit("?")).alias("category"),
        F.coalesce(F.col("trainType"), F.lit("?")).alias("train_type"),
        (F.abs(F.xxhash64("departureDate", "trainNumber")) % 5 == 0).alias("held_out"),
    )


def _encoder(features: list[str]) -> list:
    # One indexer over all columns finds every column's categories in one pass.
    stages = [StringIndexer(inputCols=features, outputCols=[f"{f}_ix" for f in features],
                            handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{f}_ix" for f in features],
                                outputCols=[f"{f}_vec" for f in features],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{f}_vec" for f in features],
                                  outputCol="features"))
    return stages


def fit_delay_model(train: DataFrame) -> PipelineModel:
    """Least squares on one-hot features (a small ridge term for stability)."""
    reg = LinearRegression(featuresCol="features", labelCol="reported_delay",
                           predictionCol="predicted_delay", regParam=0.01,
                           elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=_encoder(DELAY_FEATURES) + [reg]).fit(train)


def fit_cancellation_model(train: DataFrame) -> PipelineModel:
    """Logistic regression on one-hot features (a small ridge term)."""
    clf = LogisticRegression(featuresCol="features", labelCol="cancelled",
                             probabilityCol="probability", regParam=0.001, maxIter=50)
    return Pipeline(stages=_encoder(CANCEL_FEATURES) + [clf]).fit(train)


def arrival_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Current version of every ARRIVAL event, with features.

    Checkpointed to the shared folder: fitting makes several passes (category
    indexing, then the solver), and each would otherwise recompute the
    latest row per key.
    """
    shared_dir(spark)
    ev = current_events(landed_events(spark, tables)).where(F.col("type") == "ARRIVAL")
    return event_features(ev).checkpoint()


def delay_prediction(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted arrival delay (minutes) for every arrival without a reported
    delay, from a model fitted on the arrivals that have one."""
    rows = arrival_rows(spark, tables)
    model = fit_delay_model(rows.where(F.col("reported_delay").isNotNull()))
    unreported = rows.where(F.col("reported_delay").isNull())
    return model.transform(unreported).select(
        "departure_date", "train_number", "station_short_code", "scheduled_time",
        "station", "hour", "weekday", "operator", "category", "predicted_delay")


def delay_model_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out error of the delay model next to predicting the training mean."""
    rows = arrival_rows(spark, tables).where(F.col("reported_delay").isNotNull())
    train, test = rows.where(~F.col("held_out")), rows.where(F.col("held_out"))
    model = fit_delay_model(train)
    mean = train.agg(F.avg("reported_delay")).scalar()
    scored = model.transform(test)
    return scored.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.sqrt(F.avg((F.col("predicted_delay") - F.col("reported_delay")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((mean - F.col("reported_delay")) ** 2)).alias("baseline_rmse"))


def stop_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Current version of every scheduled stop event, with features
    (checkpointed, as :func:`arrival_rows`)."""
    shared_dir(spark)
    return event_features(current_events(landed_events(spark, tables))).checkpoint()


def cancellation_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Probability that each scheduled stop event is cancelled, from a
    logistic model over train, station and calendar attributes."""
    rows = stop_rows(spark, tables)
    model = fit_cancellation_model(rows)
    return model.transform(rows).select(
        "departure_date", "train_number", "station_short_code", "event_type",
        "scheduled_time", F.col("cancelled").cast("boolean").alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"))


def cancellation_model_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out log loss of the cancellation model next to the base rate."""
    rows = stop_rows(spark, tables)
    train, test = rows.where(~F.col("held_out")), rows.where(F.col("held_out"))
    model = fit_cancellation_model(train)
    rate = train.agg(F.avg("cancelled")).scalar()
    p = F.greatest(F.least(vector_to_array("probability")[1], F.lit(1 - 1e-9)), F.lit(1e-9))
    y = F.col("cancelled")
    scored = model.transform(test)
    base = F.greatest(F.least(rate, F.lit(1 - 1e-9)), F.lit(1e-9))
    return scored.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg(-(y * F.log(base) + (1 - y) * F.log(1 - base))).alias("baseline_log_loss"))
