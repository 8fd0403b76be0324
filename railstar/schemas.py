"""Declared schemas for every table boundary.

Nothing is inferred from data: the feed, the train documents, the typed layer,
the dimensions, the fact and the load logs all have a fixed ``StructType``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 columns of a flat timetable event, in feed order, as landed.
FEED_FIELDS = [
    T.StructField("departureDate", T.StringType()),
    T.StructField("trainNumber", T.LongType()),
    T.StructField("trainCategory", T.StringType()),
    T.StructField("trainType", T.StringType()),
    T.StructField("commuterLineID", T.StringType()),
    T.StructField("stationShortCode", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("trainStopping", T.BooleanType()),
    T.StructField("commercialStop", T.BooleanType()),
    T.StructField("scheduledTime", T.StringType()),
    T.StructField("actualTime", T.StringType()),
    T.StructField("differenceInMinutes", T.DoubleType()),
    T.StructField("operatorUICCode", T.LongType()),
    T.StructField("operatorShortCode", T.StringType()),
    T.StructField("cancelled", T.BooleanType()),
]
FEED_SCHEMA = T.StructType(FEED_FIELDS)
FEED_COLUMNS = [f.name for f in FEED_FIELDS]

# Where a landed row came from: the file's path and its modification time.
LANDING_FIELDS = [
    T.StructField("source_file", T.StringType()),
    T.StructField("file_modified_at", T.TimestampType()),
]
LANDED_SCHEMA = T.StructType(FEED_FIELDS + LANDING_FIELDS)
LANDED_COLUMNS = FEED_COLUMNS + [f.name for f in LANDING_FIELDS]

# Train-level fields repeated on every flattened event row.
TRAIN_LEVEL_COLUMNS = [
    "departureDate", "trainNumber", "trainCategory", "trainType",
    "commuterLineID", "operatorUICCode", "operatorShortCode",
]
# Element fields that become event columns when documents are flattened.
STOP_LEVEL_COLUMNS = [
    "stationShortCode", "type", "trainStopping", "commercialStop",
    "scheduledTime", "actualTime", "differenceInMinutes", "cancelled",
]

# A timetable element as the jobs read it: only the fields they use.
STOP_SCHEMA = T.StructType([
    T.StructField("stationShortCode", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("trainStopping", T.BooleanType()),
    T.StructField("commercialStop", T.BooleanType()),
    T.StructField("scheduledTime", T.StringType()),
    T.StructField("actualTime", T.StringType()),
    T.StructField("differenceInMinutes", T.LongType()),
    T.StructField("cancelled", T.BooleanType()),
])

# A train document as the jobs read it (one train on one departure date).
TRAIN_DOC_SCHEMA = T.StructType([
    T.StructField("trainNumber", T.LongType()),
    T.StructField("departureDate", T.StringType()),
    T.StructField("operatorUICCode", T.LongType()),
    T.StructField("operatorShortCode", T.StringType()),
    T.StructField("trainType", T.StringType()),
    T.StructField("trainCategory", T.StringType()),
    T.StructField("commuterLineID", T.StringType()),
    T.StructField("cancelled", T.BooleanType()),
    T.StructField("timeTableRows", T.ArrayType(STOP_SCHEMA)),
])

# Delay causes attached to a timetable element.
CAUSE_SCHEMA = T.StructType([
    T.StructField("categoryCode", T.StringType()),
    T.StructField("detailedCategoryCode", T.StringType()),
    T.StructField("thirdCategoryCode", T.StringType()),
])
STOP_WITH_CAUSES_SCHEMA = T.StructType(
    STOP_SCHEMA.fields + [T.StructField("causes", T.ArrayType(CAUSE_SCHEMA))]
)
# A train document with its revision number and the delay causes of each stop.
TRAIN_DOC_WITH_CAUSES_SCHEMA = T.StructType(
    [f for f in TRAIN_DOC_SCHEMA.fields if f.name != "timeTableRows"]
    + [
        T.StructField("version", T.LongType()),
        T.StructField("timeTableRows", T.ArrayType(STOP_WITH_CAUSES_SCHEMA)),
    ]
)

# Typed events of the silver layer, in layer order.
TYPED_FIELDS = [
    T.StructField("cancelled", T.BooleanType()),
    T.StructField("departure_date", T.DateType()),
    T.StructField("train_number", T.IntegerType()),
    T.StructField("train_category", T.StringType()),
    T.StructField("train_type", T.StringType()),
    T.StructField("commuter_line_id", T.StringType()),
    T.StructField("station_short_code", T.StringType()),
    T.StructField("train_stopping", T.BooleanType()),
    T.StructField("commercial_stop", T.BooleanType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("scheduled_time", T.TimestampType()),
    T.StructField("actual_time", T.TimestampType()),
    T.StructField("difference_in_minutes", T.IntegerType()),
    T.StructField("operator_uic_code", T.IntegerType()),
    T.StructField("operator_short_code", T.StringType()),
]
TYPED_SCHEMA = T.StructType(TYPED_FIELDS)
TYPED_COLUMNS = [f.name for f in TYPED_FIELDS]
SILVER_SCHEMA = T.StructType(TYPED_FIELDS + [
    T.StructField("event_nk", T.StringType()),
    T.StructField("actual_hour", T.IntegerType()),
])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Station lookup file (name, code), all text.
STATION_LOOKUP_SCHEMA = T.StructType([
    T.StructField("stationName", T.StringType()),
    T.StructField("stationShortCode", T.StringType()),
])

# Station metadata records as the station feed delivers them.
STATION_POINTS_SCHEMA = T.StructType([
    T.StructField("stationShortCode", T.StringType()),
    T.StructField("stationName", T.StringType()),
    T.StructField("stationUICCode", T.LongType()),
    T.StructField("countryCode", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("passengerTraffic", T.BooleanType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])

DIM_STATIONS_SCHEMA = T.StructType([
    T.StructField("station_short_code", T.StringType()),
    T.StructField("station_id", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("station_name", T.StringType()),
])
DIM_OPERATORS_SCHEMA = T.StructType([
    T.StructField("operator_short_code", T.StringType()),
    T.StructField("operator_id", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])
DIM_TRAINS_SCHEMA = T.StructType([
    T.StructField("train_number", T.IntegerType()),
    T.StructField("train_category", T.StringType()),
    T.StructField("train_type", T.StringType()),
    T.StructField("commuter_line_id", T.StringType()),
    T.StructField("train_id", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])
DIM_DATE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("weekday_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("week_number", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("date_id", T.IntegerType()),
])

FACT_SCHEMA = T.StructType([
    T.StructField("event_nk", T.StringType()),
    T.StructField("cancelled", T.BooleanType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("train_stopping", T.BooleanType()),
    T.StructField("commercial_stop", T.BooleanType()),
    T.StructField("scheduled_date", T.DateType()),
    T.StructField("scheduled_time", T.TimestampType()),
    T.StructField("actual_time", T.TimestampType()),
    T.StructField("difference_in_minutes", T.IntegerType()),
    T.StructField("actual_hour", T.IntegerType()),
    T.StructField("station_id", T.IntegerType()),
    T.StructField("operator_id", T.IntegerType()),
    T.StructField("train_id", T.IntegerType()),
    T.StructField("date_id", T.IntegerType()),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

BRONZE_LOG_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("new_rows", T.LongType()),
])
SILVER_LOG_SCHEMA = T.StructType([
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("latest_data_date", T.DateType()),
    T.StructField("new_rows", T.LongType()),
])
PARAMETERS_SCHEMA = T.StructType([
    T.StructField("param_name", T.StringType()),
    T.StructField("param_value", T.IntegerType()),
])

# Key columns of each dimension, in numbering order.
STATION_KEY = ["station_short_code"]
OPERATOR_KEY = ["operator_short_code"]
TRAIN_KEY = ["train_number", "train_category", "train_type", "commuter_line_id"]
DATE_KEY = ["date"]
