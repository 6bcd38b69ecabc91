"""Input tables of a data folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptledger.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's fixed schema (never inferred)."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def request_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``request_logs`` table of ``data_dir``."""
    return read_table(spark, data_dir, "request_logs")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``requests`` table of ``data_dir``."""
    return read_table(spark, data_dir, "requests")


def raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``raw_requests`` table of ``data_dir``."""
    return read_table(spark, data_dir, "raw_requests")


def provider_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``provider_models`` table of ``data_dir``."""
    return read_table(spark, data_dir, "provider_models")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``log_lines`` table of ``data_dir``."""
    return read_table(spark, data_dir, "log_lines")


def saved_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``saved_filters`` table of ``data_dir``."""
    return read_table(spark, data_dir, "saved_filters")
