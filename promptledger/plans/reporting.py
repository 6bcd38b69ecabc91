"""Jobs over a data folder: responses, display formats and the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptledger.operators import report
from promptledger.session import prepare_session
from promptledger.sources import tables


def invoke_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows in the invocation response shape."""
    prepare_session(spark)
    return report.invoke_responses(tables.request_logs(spark, data_dir))


def format_latencies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each latency with two decimals, as the web client shows it."""
    prepare_session(spark)
    return report.format_latencies(tables.request_logs(spark, data_dir))


def localize_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each creation time in US Central time, in the client's 12-hour format."""
    prepare_session(spark)
    return report.localize_timestamps(tables.request_logs(spark, data_dir))


def history_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log as the history table: oldest first, display formats applied."""
    prepare_session(spark)
    return report.history_report(tables.request_logs(spark, data_dir))


def daily_volume_local_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and mean latency per US Central day and requested model."""
    prepare_session(spark)
    return report.daily_volume_local(tables.request_logs(spark, data_dir))


def normalize_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The creation-time texts of exported lines read as UTC times."""
    prepare_session(spark)
    return report.normalize_timestamps(tables.log_lines(spark, data_dir))
