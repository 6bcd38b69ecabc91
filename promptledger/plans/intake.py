"""Jobs over a data folder: request validation, ingestion, deduplication and model resolution.

Jobs that write (quarantine, the clean request table) take an output folder; without one they use
a fresh folder under the cluster's shared checkpoint folder. They return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptledger.operators import catalog
from promptledger.operators import requests as req
from promptledger.schemas import PARSED_REQUESTS_SCHEMA, REQUESTS_SCHEMA
from promptledger.session import prepare_session, scratch_path
from promptledger.sources import tables


def parse_requests_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw bodies in one pass; valid rows go to ``<out>/valid=true``, rejects to ``<out>/valid=false``."""
    prepare_session(spark)
    out = out_dir or scratch_path(spark, "parsed-requests")
    req.parse_requests(tables.raw_requests(spark, data_dir)).write.mode("overwrite").partitionBy("valid").parquet(out)
    return spark.read.schema(PARSED_REQUESTS_SCHEMA).parquet(out).select(PARSED_REQUESTS_SCHEMA.names)


def ingest_raw_requests_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean request table (one row per id with a valid body) and a quarantine of invalid bodies.

    Both outputs are overwritten, so a rerun replaces them instead of adding rows.
    """
    prepare_session(spark)
    out = out_dir or scratch_path(spark, "ingested-requests")
    raw = tables.raw_requests(spark, data_dir)
    req.rejected_bodies(raw).write.mode("overwrite").parquet(f"{out}/rejects")
    req.valid_requests(req.parse_requests(raw)).write.mode("overwrite").parquet(f"{out}/requests")
    return spark.read.schema(REQUESTS_SCHEMA).parquet(f"{out}/requests")


def reject_reason_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid raw request bodies counted by rejection reason."""
    prepare_session(spark)
    return req.reject_reason_counts(req.parse_requests(tables.raw_requests(spark, data_dir)))


def prepare_prompts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web client's send rules applied to requests: blank prompts dropped, defaults filled."""
    prepare_session(spark)
    return req.prepare_prompts(tables.requests(spark, data_dir))


def dedupe_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered requests collapsed to their first submission."""
    prepare_session(spark)
    return req.dedupe_requests(tables.requests(spark, data_dir))


def unlogged_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with no row in the log yet: the work left after a stop."""
    prepare_session(spark)
    return req.unlogged_requests(tables.requests(spark, data_dir), tables.request_logs(spark, data_dir))


def reconcile_requests_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request id matched between requests and log: pending, logged, duplicated or orphan."""
    prepare_session(spark)
    return req.reconcile_requests_logs(tables.requests(spark, data_dir), tables.request_logs(spark, data_dir))


def available_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model names usable for text generation, in full and short form."""
    prepare_session(spark)
    return catalog.available_models(tables.provider_models(spark, data_dir))


def resolve_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model each request will run on, with ordered fallbacks."""
    prepare_session(spark)
    return catalog.resolve_models(tables.requests(spark, data_dir), tables.provider_models(spark, data_dir))


def requested_model_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each model name in the log, what it resolves to and whether calls fell back."""
    prepare_session(spark)
    return catalog.requested_model_resolution(
        tables.request_logs(spark, data_dir), tables.provider_models(spark, data_dir)
    )


def fallback_rate_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of calls whose requested model silently fell back."""
    prepare_session(spark)
    return catalog.fallback_rate_by_day(tables.request_logs(spark, data_dir), tables.provider_models(spark, data_dir))
