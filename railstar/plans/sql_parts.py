"""Shared fragments of the expected-result SQL (DuckDB dialect) that state what
queries return.  Tests run them over the same Parquet tables, registered as
views under their table names, and compare results with the Spark jobs."""

# Feed text time -> UTC instant (naive UTC timestamp) and whole epoch seconds.
def ts(col: str) -> str:
    return f"timezone('UTC', CAST({col} AS TIMESTAMPTZ))"


def epoch_s(col: str) -> str:
    return f"CAST(floor(epoch(CAST({col} AS TIMESTAMPTZ))) AS BIGINT)"


# Exact half-to-even rounding of S / D for integers S and D > 0.
def half_even_ratio(s: str, d: str) -> str:
    r = f"(((({s}) % ({d})) + ({d})) % ({d}))"
    q = f"((({s}) - {r}) // ({d}))"
    return (f"({q} + CASE WHEN 2 * {r} > ({d}) THEN 1 WHEN 2 * {r} < ({d}) THEN 0 "
            f"WHEN {q} % 2 <> 0 THEN 1 ELSE 0 END)")


# Seconds between actual and scheduled time of a feed row (NULL if either is).
SECONDS = f"({epoch_s('actualTime')} - {epoch_s('scheduledTime')})"

# Batch mean delay over a relation `rel` of feed rows: one column `m`.
def batch_mean(rel: str) -> str:
    return (f"(SELECT CASE WHEN count(s) = 0 THEN 0 ELSE CAST("
            f"{half_even_ratio('sum(s)', 'count(s) * 60')} AS INTEGER) END AS m "
            f"FROM (SELECT {SECONDS} AS s FROM {rel}) x)")


# Imputed delay of a feed row, given the batch mean column `m`.
IMPUTED = (f"CAST(coalesce(CAST(trunc(differenceInMinutes) AS INTEGER), "
           f"CAST(round({SECONDS} / 60.0) AS INTEGER), m) AS INTEGER)")

# Hashed natural event key of a feed row.
EVENT_NK = (
    "sha256(concat_ws('||', CAST(trainNumber AS VARCHAR), stationShortCode, \"type\", "
    "strftime(" + ts("scheduledTime") + ", '%Y-%m-%d %H:%M:%S') || CASE WHEN "
    "microsecond(" + ts("scheduledTime") + ") % 1000000 = 0 THEN '' ELSE "
    "rtrim('.' || lpad(CAST(microsecond(" + ts("scheduledTime") + ") % 1000000 AS VARCHAR), 6, '0'), '0') END))"
)

# UTC hour of the actual time, else of the scheduled time.
ACTUAL_HOUR = f"CAST(hour(coalesce({ts('actualTime')}, {ts('scheduledTime')})) AS INTEGER)"


def silver_select(mean: str = "m") -> str:
    """Typed silver columns of a feed row, with the batch mean column ``mean``."""
    imputed = IMPUTED.replace(", m)", f", {mean})")
    return f"""cancelled, CAST(departureDate AS DATE) AS departure_date,
    CAST(trainNumber AS INTEGER) AS train_number, trainCategory AS train_category,
    trainType AS train_type, commuterLineID AS commuter_line_id,
    stationShortCode AS station_short_code, trainStopping AS train_stopping,
    coalesce(trainStopping, false) AS commercial_stop, "type" AS event_type,
    {ts('scheduledTime')} AS scheduled_time, {ts('actualTime')} AS actual_time,
    {imputed} AS difference_in_minutes, CAST(operatorUICCode AS INTEGER) AS operator_uic_code,
    operatorShortCode AS operator_short_code, {EVENT_NK} AS event_nk,
    {ACTUAL_HOUR} AS actual_hour"""
