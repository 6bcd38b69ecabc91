"""Projections of the log for callers and for the history page.

The service answers an invocation with six columns of the new log row, and the history page shows
the whole log oldest first with the default model filled in, latency to two decimals and the time
in US Central. All of it is column expressions over the log; the only sort is on the timestamp,
never on its formatted text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptledger.functions import json_fields
from promptledger.functions.formats import two_decimals
from promptledger.functions.times import DISPLAY_ZONE, local_date, normalize_iso_text, to_display_time
from promptledger.operators.listing import listing_order
from promptledger.session import require_utc

DEFAULT_MODEL = "gemini-2.5-flash-lite"


def invoke_responses(logs: DataFrame) -> DataFrame:
    """The invocation response of each log row: a null output is shown as ''."""
    return logs.select(
        "id", "provider", "model", F.coalesce("output", F.lit("")).alias("output"), "latency_ms", "created_at"
    )


def format_latencies(logs: DataFrame) -> DataFrame:
    """``id`` and ``latency``: latency with exactly two decimals as the client shows it."""
    return logs.select("id", two_decimals(F.col("latency_ms")).alias("latency"))


def localize_timestamps(logs: DataFrame, zone: str = DISPLAY_ZONE) -> DataFrame:
    """``id`` and ``created``: the UTC creation time as local time in ``zone``, 12-hour display."""
    require_utc(logs.sparkSession)
    return logs.select("id", to_display_time(F.col("created_at"), zone).alias("created"))


def history_report(logs: DataFrame, zone: str = DISPLAY_ZONE, default_model: str = DEFAULT_MODEL) -> DataFrame:
    """The history table: oldest first, default model for a null or empty one, display formats."""
    require_utc(logs.sparkSession)
    return logs.orderBy(*listing_order(newest_first=False)).select(
        "id",
        F.coalesce(F.nullif(F.col("model"), F.lit("")), F.lit(default_model)).alias("model"),
        "prompt",
        F.coalesce("output", F.lit("")).alias("output"),
        two_decimals(F.col("latency_ms")).alias("latency"),
        to_display_time(F.col("created_at"), zone).alias("created"),
    )


def daily_volume_local(logs: DataFrame, zone: str = DISPLAY_ZONE) -> DataFrame:
    """Calls and mean latency per local calendar day in ``zone`` and stored model."""
    require_utc(logs.sparkSession)
    return (
        logs.where(F.col("created_at").isNotNull())
        .groupBy(local_date(F.col("created_at"), zone).alias("local_day"), "model")
        .agg(F.count(F.lit(1)).alias("calls"), F.avg("latency_ms").alias("avg_latency_ms"))
    )


def normalize_timestamps(lines: DataFrame) -> DataFrame:
    """For each exported line that is a JSON object: its ``created_at`` text and that text as UTC."""
    require_utc(lines.sparkSession)
    doc = json_fields.parse(F.col("line"))
    parsed = lines.select("export_file", "line_no", doc.alias("doc")).where(
        json_fields.is_object(F.col("doc"))
    )
    text = json_fields.string_field(F.col("doc"), "created_at")
    return parsed.select(
        "export_file",
        "line_no",
        text.alias("created_text"),
        normalize_iso_text(text).alias("created_utc"),
    )


# Reference SQL (DuckDB) for the report jobs. Latency ties at the third decimal are exactly the
# doubles whose eight-fold absolute value is an odd integer; nudging those away from zero before
# printf gives the client's half-away-from-zero rounding of the exact binary value.
RESPONSE_ROWS_SQL = """
SELECT id, provider, model, coalesce(output, '') AS output, latency_ms, created_at FROM request_logs
"""

TWO_DECIMAL_LATENCIES_SQL = """
SELECT id,
       CASE WHEN latency_ms IS NULL THEN ''
            WHEN latency_ms = 0 THEN '0.00'
            ELSE printf('%.2f', CASE WHEN abs(latency_ms) * 8 % 2 = 1
                                     THEN latency_ms + sign(latency_ms) * 0.001 ELSE latency_ms END)
       END AS latency
FROM request_logs
"""

CENTRAL_DISPLAY_TIMES_SQL = """
SELECT id,
       strftime(timezone('America/Chicago', created_at AT TIME ZONE 'UTC'), '%m/%d/%Y, %I:%M:%S %p') AS created
FROM request_logs
"""

HISTORY_TABLE_SQL = """
SELECT id,
       coalesce(nullif(model, ''), 'gemini-2.5-flash-lite') AS model,
       prompt,
       coalesce(output, '') AS output,
       CASE WHEN latency_ms IS NULL THEN ''
            WHEN latency_ms = 0 THEN '0.00'
            ELSE printf('%.2f', CASE WHEN abs(latency_ms) * 8 % 2 = 1
                                     THEN latency_ms + sign(latency_ms) * 0.001 ELSE latency_ms END)
       END AS latency,
       strftime(timezone('America/Chicago', created_at AT TIME ZONE 'UTC'), '%m/%d/%Y, %I:%M:%S %p') AS created
FROM request_logs
ORDER BY created_at ASC NULLS LAST, id ASC
"""

CENTRAL_DAILY_VOLUME_SQL = """
SELECT CAST(timezone('America/Chicago', created_at AT TIME ZONE 'UTC') AS DATE) AS local_day,
       model, count(*) AS calls, avg(latency_ms) AS avg_latency_ms
FROM request_logs WHERE created_at IS NOT NULL
GROUP BY ALL
"""
