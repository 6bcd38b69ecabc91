"""Audits and usage analytics of the call log.

Every job is a grouping or a filter over the whole log. Groupings use partial (map-side)
aggregation, so a hot label or prompt is combined inside each task before the shuffle. Where a
share of a total is needed, the total comes from a window over the already-grouped table, whose
size is set by the number of distinct labels, not by the number of calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptledger.functions.text import code_points, is_blank_prompt, simple_lower, white_space_trim
from promptledger.functions.times import seconds_between
from promptledger.operators.sequence import with_gap_sessions, with_prior_max


def id_integrity_audit(logs: DataFrame) -> DataFrame:
    """One row: row count, distinct ids, id range and the number of unused ids inside the range."""
    return logs.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    ).select(
        "rows",
        "distinct_ids",
        "min_id",
        "max_id",
        (F.col("max_id") - F.col("min_id") + F.lit(1) - F.col("distinct_ids")).alias("missing_ids"),
    )


def out_of_order_logs(logs: DataFrame) -> DataFrame:
    """Rows created earlier than some row with a smaller id, with that latest earlier time and the lag."""
    timed = logs.select("id", "created_at")
    with_prior = with_prior_max(timed, [F.col("id").asc()], "created_at", "prior_max")
    return with_prior.where(F.col("created_at") < F.col("prior_max")).select(
        "id",
        "created_at",
        "prior_max",
        seconds_between(F.col("prior_max"), F.col("created_at")).alias("lag_seconds"),
    )


def provider_label_variants(logs: DataFrame) -> DataFrame:
    """Stored provider labels that fold (trim, lower-case) to a form shared with another label."""
    per_label = (
        logs.where(F.col("provider").isNotNull())
        .groupBy(F.col("provider").alias("label"))
        .agg(F.count(F.lit(1)).alias("calls"))
        .withColumn("folded", simple_lower(white_space_trim(F.col("label"))))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (
        per_label.withColumn("variants", variants)
        .where(F.col("variants") >= 2)
        .select("folded", "label", "calls", "variants")
    )


def null_output_rate(logs: DataFrame) -> DataFrame:
    """Per stored model: calls, null outputs, empty outputs and their combined share."""
    return (
        logs.groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("output").isNull()).alias("null_outputs"),
            F.count_if(F.col("output") == F.lit("")).alias("empty_outputs"),
        )
        .withColumn("share", (F.col("null_outputs") + F.col("empty_outputs")) / F.col("calls"))
    )


def model_usage_share(logs: DataFrame) -> DataFrame:
    """Calls per stored (provider, model) pair and their share of all calls."""
    grouped = logs.groupBy("provider", "model").agg(F.count(F.lit(1)).alias("calls"))
    total = F.sum("calls").over(Window.partitionBy(F.lit(0)))
    return grouped.withColumn("share", F.col("calls") / total)


def top_prompts(logs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent exact prompts with their calls and distinct models; ties by prompt."""
    counted = (
        logs.where(F.col("prompt").isNotNull())
        .groupBy("prompt")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct("model").alias("models"))
    )
    order = [F.col("calls").desc(), F.col("prompt").asc()]
    top = counted.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "prompt", "calls", "models"
    )


def prompt_length_stats(logs: DataFrame) -> DataFrame:
    """Per stored model: calls and prompt/output lengths in code points."""
    prompt_len = code_points(F.col("prompt"))
    return logs.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min(prompt_len).alias("min_prompt"),
        F.max(prompt_len).alias("max_prompt"),
        F.avg(prompt_len).alias("avg_prompt"),
        F.avg(code_points(F.col("output"))).alias("avg_output"),
    )


def blank_prompt_audit(logs: DataFrame) -> DataFrame:
    """Calls whose prompt the client would have refused as blank, with its length in code points."""
    return logs.where(is_blank_prompt(F.col("prompt"))).select(
        "id", "provider", "model", code_points(F.col("prompt")).alias("code_points")
    )


def volume_cube(logs: DataFrame) -> DataFrame:
    """Monthly calls and mean latency, rolled up over (month, provider, model) to a grand total."""
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    rolled = logs.rollup(month, "provider", "model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.lit(3) - F.bit_count("_gid")).cast("int")
    return rolled.select(level.alias("level"), "month", "provider", "model", "calls", "avg_latency_ms")


def call_bursts(logs: DataFrame, quiet_seconds: float = 300.0) -> DataFrame:
    """Per provider label, runs of calls with less than ``quiet_seconds`` between neighbours."""
    timed = logs.where(F.col("created_at").isNotNull()).select("provider", "created_at", "id", "prompt")
    sessions = with_gap_sessions(timed, ["provider"], "created_at", "id", quiet_seconds, "burst_start")
    return sessions.groupBy("provider", "burst_start").agg(
        F.max("created_at").alias("burst_end"),
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("prompt").alias("distinct_prompts"),
    ).select("provider", "burst_start", "burst_end", "calls", "distinct_prompts")


def duplicate_log_entries(logs: DataFrame) -> DataFrame:
    """Request ids logged more than once, with their log ids, whether the copies agree, and their spread."""
    content = F.struct("provider", "model", "prompt", "output")
    grouped = (
        logs.where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("log_rows"),
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.min(content).alias("_first"),
            F.max(content).alias("_last"),
            F.count("created_at").alias("_timed"),
            F.min("created_at").alias("_earliest"),
            F.max("created_at").alias("_latest"),
        )
        .where(F.col("log_rows") >= 2)
    )
    return grouped.select(
        "request_id",
        "log_rows",
        "ids",
        F.col("_first").eqNullSafe(F.col("_last")).alias("same_content"),
        F.when(
            F.col("_timed") == F.col("log_rows"), seconds_between(F.col("_latest"), F.col("_earliest"))
        ).alias("span_seconds"),
    )


def distinct_prompts_approx(logs: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per stored model: exact calls and a HyperLogLog++ estimate of its distinct prompts."""
    return logs.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.approx_count_distinct("prompt", relative_error).cast("double").alias("distinct_prompts"),
    )


def sample_logs_for_review(logs: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample: a row is kept when a hash of (seed, id) falls below ``fraction``.

    Inclusion depends only on the seed and the row's id, so the sample is the same under any
    partitioning and rerun, and each model's count is binomial around ``fraction`` of its rows.
    """
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return logs.where(unit < F.lit(fraction)).select(
        "id", "provider", "model", "latency_ms", "status", "created_at", "prompt", "output"
    )


# Reference SQL (DuckDB) for the audit jobs. The client's blank set is spelled out as a class.
ID_RANGE_AUDIT_SQL = """
SELECT count(*) AS rows, count(DISTINCT id) AS distinct_ids, min(id) AS min_id, max(id) AS max_id,
       max(id) - min(id) + 1 - count(DISTINCT id) AS missing_ids
FROM request_logs
"""

LATE_ROWS_SQL = """
WITH w AS (
  SELECT id, created_at,
         max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM request_logs
)
SELECT id, created_at, prior_max, (epoch_us(prior_max) - epoch_us(created_at)) / 1e6 AS lag_seconds
FROM w WHERE created_at < prior_max
"""

OUTPUT_GAPS_BY_MODEL_SQL = """
SELECT model, count(*) AS calls, count(*) FILTER (WHERE output IS NULL) AS null_outputs,
       count(*) FILTER (WHERE output = '') AS empty_outputs,
       (count(*) FILTER (WHERE output IS NULL) + count(*) FILTER (WHERE output = '')) / count(*) AS share
FROM request_logs GROUP BY model
"""

LABEL_PAIR_SHARES_SQL = """
SELECT provider, model, count(*) AS calls, count(*) / sum(count(*)) OVER () AS share
FROM request_logs GROUP BY provider, model
"""

TWENTY_COMMONEST_PROMPTS_SQL = """
WITH c AS (
  SELECT prompt, count(*) AS calls, count(DISTINCT model) AS models
  FROM request_logs WHERE prompt IS NOT NULL GROUP BY prompt
)
SELECT row_number() OVER (ORDER BY calls DESC, prompt) AS rank, prompt, calls, models
FROM c ORDER BY calls DESC, prompt LIMIT 20
"""

LENGTHS_BY_MODEL_SQL = """
SELECT model, count(*) AS calls, min(length(prompt)) AS min_prompt, max(length(prompt)) AS max_prompt,
       avg(length(prompt)) AS avg_prompt, avg(length(output)) AS avg_output
FROM request_logs GROUP BY model
"""

BLANK_PROMPTS_SQL = r"""
SELECT id, provider, model, length(prompt) AS code_points
FROM request_logs
WHERE prompt IS NULL
   OR regexp_full_match(prompt, '[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*')
"""

MONTHLY_ROLLUP_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, provider, model, latency_ms FROM request_logs
)
SELECT CAST(3 - (grouping(month) + grouping(provider) + grouping(model)) AS INTEGER) AS level,
       month, provider, model, count(*) AS calls, avg(latency_ms) AS avg_latency_ms
FROM m GROUP BY ROLLUP (month, provider, model)
"""

FIVE_MINUTE_BURSTS_SQL = """
WITH t AS (
  SELECT provider, created_at, id, prompt,
         lag(created_at) OVER (PARTITION BY provider ORDER BY created_at, id) AS prev
  FROM request_logs WHERE created_at IS NOT NULL
), f AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch_us(created_at) - epoch_us(prev) >= 300000000 THEN 1 ELSE 0 END AS fresh
  FROM t
), g AS (
  SELECT *, sum(fresh) OVER (PARTITION BY provider ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS burst
  FROM f
)
SELECT provider, min(created_at) AS burst_start, max(created_at) AS burst_end, count(*) AS calls,
       count(DISTINCT prompt) AS distinct_prompts
FROM g GROUP BY provider, burst
"""

REPEATED_REQUEST_IDS_SQL = """
SELECT request_id, count(*) AS log_rows, list(id ORDER BY id) AS ids,
       min((provider, model, prompt, output)) IS NOT DISTINCT FROM max((provider, model, prompt, output)) AS same_content,
       CASE WHEN count(created_at) = count(*)
            THEN (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6 END AS span_seconds
FROM request_logs WHERE request_id IS NOT NULL
GROUP BY request_id HAVING count(*) >= 2
"""
