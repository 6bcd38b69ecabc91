"""Jobs over a data folder: audits, usage and latency analytics of the call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptledger.operators import audits, concurrency, latency, search, similarity, topics
from promptledger.session import prepare_session
from promptledger.sources import tables


def id_integrity_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log id check after appends and restarts: rows, distinct ids, id range and unused ids."""
    prepare_session(spark)
    return audits.id_integrity_audit(tables.request_logs(spark, data_dir))


def out_of_order_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late log rows: created before some row with a smaller id, with the latest such time and the lag."""
    prepare_session(spark)
    return audits.out_of_order_logs(tables.request_logs(spark, data_dir))


def provider_label_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider labels that differ only in case or surrounding white space, with their calls."""
    prepare_session(spark)
    return audits.provider_label_variants(tables.request_logs(spark, data_dir))


def null_output_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested model, how often calls came back with a null or empty output."""
    prepare_session(spark)
    return audits.null_output_rate(tables.request_logs(spark, data_dir))


def model_usage_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per stored (provider, model) pair and their share of the whole log."""
    prepare_session(spark)
    return audits.model_usage_share(tables.request_logs(spark, data_dir))


def top_prompts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent exact prompts, the first candidates for caching."""
    prepare_session(spark)
    return audits.top_prompts(tables.request_logs(spark, data_dir))


def prompt_length_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompt and output lengths in code points per requested model."""
    prepare_session(spark)
    return audits.prompt_length_stats(tables.request_logs(spark, data_dir))


def blank_prompt_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls whose prompt the web client would have refused as blank."""
    prepare_session(spark)
    return audits.blank_prompt_audit(tables.request_logs(spark, data_dir))


def volume_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly calls and mean latency rolled up over month, provider and model."""
    prepare_session(spark)
    return audits.volume_cube(tables.request_logs(spark, data_dir))


def call_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider label's calls split into bursts separated by five quiet minutes."""
    prepare_session(spark)
    return audits.call_bursts(tables.request_logs(spark, data_dir))


def duplicate_log_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests logged more than once, with all their log ids and whether the copies agree."""
    prepare_session(spark)
    return audits.duplicate_log_entries(tables.request_logs(spark, data_dir))


def distinct_prompts_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct prompts per requested model, to size a prompt cache."""
    prepare_session(spark)
    return audits.distinct_prompts_approx(tables.request_logs(spark, data_dir))


def sample_logs_for_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of calls for manual review."""
    prepare_session(spark)
    return audits.sample_logs_for_review(tables.request_logs(spark, data_dir))


def latency_rollup_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly calls and latency summary per requested model."""
    prepare_session(spark)
    return latency.latency_rollup_hourly(tables.request_logs(spark, data_dir))


def latency_percentiles_by_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank p50, p95 and p99 latency per requested model."""
    prepare_session(spark)
    return latency.latency_percentiles_by_model(tables.request_logs(spark, data_dir))


def latency_percentiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of latency percentiles per model and hour."""
    prepare_session(spark)
    return latency.latency_percentiles_approx(tables.request_logs(spark, data_dir))


def latency_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls with negative latency or more than ten times their model's median."""
    prepare_session(spark)
    return latency.latency_outliers(tables.request_logs(spark, data_dir))


def latency_length_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the least-squares line of latency against prompt length."""
    prepare_session(spark)
    return latency.latency_length_fit(tables.request_logs(spark, data_dir))


def latency_trend_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean latency per model with its trailing seven-day mean."""
    prepare_session(spark)
    return latency.latency_trend_daily(tables.request_logs(spark, data_dir))


def latency_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per model and fixed latency bucket, with each bucket's share."""
    prepare_session(spark)
    return latency.latency_histogram(tables.request_logs(spark, data_dir))


def exact_prompt_cache_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls that repeated an earlier answered prompt to the same model."""
    prepare_session(spark)
    return similarity.exact_prompt_cache_hits(tables.request_logs(spark, data_dir))


def near_duplicate_prompts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different prompts whose word shingles nearly coincide (Jaccard >= 0.8)."""
    prepare_session(spark)
    return similarity.near_duplicate_prompts(tables.request_logs(spark, data_dir))


def prompt_duplicate_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate prompts grouped into clusters by following similar pairs."""
    prepare_session(spark)
    return similarity.prompt_duplicate_clusters(tables.request_logs(spark, data_dir))


def semantic_cache_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request matched to the most similar answered log prompt of the same model."""
    prepare_session(spark)
    return similarity.semantic_cache_lookup(tables.requests(spark, data_dir), tables.request_logs(spark, data_dir))


def prompt_cache_savings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the calls and latency an exact prompt cache would have saved over the whole log."""
    prepare_session(spark)
    return similarity.prompt_cache_savings(tables.request_logs(spark, data_dir))


def latency_daily_by_provider_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and provider label: calls, mean and exact p50/p95 latency."""
    prepare_session(spark)
    return latency.latency_daily_by_provider(tables.request_logs(spark, data_dir))


def peak_concurrent_calls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls in flight per hour and the most at one moment, to size parallel calls and quotas."""
    prepare_session(spark)
    return concurrency.peak_concurrent_calls(tables.request_logs(spark, data_dir))


def compare_models_on_shared_prompts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency of each two models on the prompts that both were sent."""
    prepare_session(spark)
    return latency.compare_models_on_shared_prompts(tables.request_logs(spark, data_dir))


def search_calls_job(spark: SparkSession, data_dir: str, text: str = "Draft reminder dates") -> DataFrame:
    """The hundred logged calls that best match a search text."""
    prepare_session(spark)
    return search.search_calls(tables.request_logs(spark, data_dir), text)


def prompt_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What callers ask about: topics of the logged prompts with their telling words, and their calls per month."""
    prepare_session(spark)
    return topics.prompt_topics(tables.request_logs(spark, data_dir))
