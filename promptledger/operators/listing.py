"""Filtering, ordering and listing the call log.

These are the log queries of the service: optional exact-match filters on the stored model and
provider labels, an optional inclusive time range, newest first. Every filter is an ordinary
``where`` on stored columns, so equality and time bounds reach the Parquet scan as pushed filters,
and on the partitioned store a time range also prunes ``log_date`` partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptledger.functions.times import bound_literal
from promptledger.operators.sequence import with_positions
from promptledger.schemas import LISTING_COLUMNS


def filter_by_model(logs: DataFrame, model: str | None) -> DataFrame:
    """Keep rows whose stored model equals ``model`` exactly; None or '' keeps every row."""
    if not model:
        return logs
    return logs.where(F.col("model") == F.lit(model))


def filter_by_provider(logs: DataFrame, provider: str | None) -> DataFrame:
    """Keep rows whose stored provider label equals ``provider`` exactly; None or '' keeps every row."""
    if not provider:
        return logs
    return logs.where(F.col("provider") == F.lit(provider))


def filter_by_time(logs: DataFrame, date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Keep rows with ``date_from <= created_at <= date_to``.

    Each bound is ISO 8601 text read as Python's ``datetime.fromisoformat`` reads it; a bare date is
    midnight (for ``date_to`` too), an offset is converted to UTC and no offset means UTC. A bound
    that is absent or not valid is dropped on its own. When the input carries the store's
    ``log_date`` partition column, matching date bounds are added so whole partitions are skipped.
    """
    lower = bound_literal(date_from)
    upper = bound_literal(date_to)
    has_date = "log_date" in logs.columns
    if lower is not None:
        logs = logs.where(F.col("created_at") >= lower)
        if has_date:
            logs = logs.where(F.col("log_date") >= F.to_date(lower))
    if upper is not None:
        logs = logs.where(F.col("created_at") <= upper)
        if has_date:
            logs = logs.where(F.col("log_date") <= F.to_date(upper))
    return logs


def listing_order(newest_first: bool = True) -> list[Column]:
    """The total order of the log: by creation time, ties by id, null times last either way."""
    if newest_first:
        return [F.col("created_at").desc_nulls_last(), F.col("id").desc_nulls_last()]
    return [F.col("created_at").asc_nulls_last(), F.col("id").asc_nulls_last()]


def order_logs(logs: DataFrame, newest_first: bool = True) -> DataFrame:
    """Sort the whole log by creation time (newest or oldest first), ties broken by id."""
    return logs.orderBy(*listing_order(newest_first))


def log_positions(logs: DataFrame, newest_first: bool = True) -> DataFrame:
    """``id`` and ``position``: each row's 1-based place in the log's total order."""
    return with_positions(logs.select("id", "created_at"), listing_order(newest_first)).select(
        "id", "position"
    )


def list_requests(
    logs: DataFrame,
    model: str | None = None,
    provider: str | None = None,
    date_from: str | None = None,
    date_to: str | None = None,
) -> DataFrame:
    """The log listing: active filters ANDed, newest first, the eight listing columns, no limit."""
    return (
        logs.transform(filter_by_model, model)
        .transform(filter_by_provider, provider)
        .transform(filter_by_time, date_from, date_to)
        .select(*LISTING_COLUMNS)
        .transform(order_logs, True)
    )


def latest_requests(logs: DataFrame, k: int = 100) -> DataFrame:
    """The newest ``k`` rows in listing order with their ``rank``: a top-k, so only k rows leave each task."""
    top = logs.select(*LISTING_COLUMNS).orderBy(*listing_order(True)).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*listing_order(True))).cast("bigint"))
    return ranked.select("rank", *LISTING_COLUMNS)


# Reference SQL (DuckDB, tables registered as views under their names) for the default arguments
# of the listing jobs. Bounds appear already converted to UTC: '2025-W12-3' is Wednesday
# 2025-03-19 and '2025-03-20T12:00:00+02:00' is 10:00 UTC.
SCAN_LOGS_SQL = "SELECT * FROM request_logs"

GEMINI_FLASH_ROWS_SQL = "SELECT * FROM request_logs WHERE model = 'gemini-2.5-flash'"

GEMINI_LABEL_ROWS_SQL = "SELECT * FROM request_logs WHERE provider = 'gemini'"

MARCH_10_TO_19_ROWS_SQL = """
SELECT * FROM request_logs
WHERE created_at >= TIMESTAMP '2025-03-10 00:00:00' AND created_at <= TIMESTAMP '2025-03-19 00:00:00'
"""

NEWEST_FIRST_POSITIONS_SQL = """
SELECT id, row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS position
FROM request_logs
"""

GEMINI_FLASH_MARCH_LISTING_SQL = """
SELECT id, provider, model, latency_ms, status, created_at, prompt, output
FROM request_logs
WHERE model = 'gemini-2.5-flash' AND provider = 'gemini'
  AND created_at >= TIMESTAMP '2025-03-01 00:00:00'
  AND created_at <= TIMESTAMP '2025-03-20 10:00:00'
ORDER BY created_at DESC, id DESC
"""

NEWEST_HUNDRED_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS rank,
       id, provider, model, latency_ms, status, created_at, prompt, output
FROM request_logs
ORDER BY created_at DESC NULLS LAST, id DESC
LIMIT 100
"""
