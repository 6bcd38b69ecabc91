"""Incoming requests: body validation, client send rules, redelivery, and matching against the log.

A request body is valid when it is a JSON object whose ``provider``, ``model`` and ``prompt`` keys
are all present and all JSON strings (empty allowed); other keys are ignored. Rejects carry the
first reason that applies, in this order: ``not_json``, ``not_object``, ``duplicate_key``,
``missing_field``, ``not_string``. Validation uses JVM-side variant functions only.

Redelivered requests are collapsed by a grouping whose aggregate is the minimum of
(time, provider, model, prompt); that aggregate is computed partially in every task, so a request
id delivered very many times still shuffles one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptledger.functions import json_fields
from promptledger.functions.text import is_blank_prompt

REQUEST_FIELDS = ["provider", "model", "prompt"]
REJECT_REASONS = ["not_json", "not_object", "duplicate_key", "missing_field", "not_string"]


def with_reasons(raw: DataFrame, body_col: str = "body") -> DataFrame:
    """``raw`` with its parsed body ``_doc`` and ``reason``: why the body is rejected, or null when it is valid."""
    parsed = raw.withColumn("_doc", json_fields.parse(F.col(body_col)))
    kinds = F.array(*[json_fields.value_type(F.col("_doc"), f) for f in REQUEST_FIELDS])
    reason = (
        F.when(F.col("_doc").isNull(), F.lit("not_json"))
        .when(~json_fields.is_object(F.col("_doc")), F.lit("not_object"))
        .when(json_fields.has_duplicate_top_level_key(F.col(body_col)), F.lit("duplicate_key"))
        .when(F.exists("_kinds", lambda kind: kind.isNull()), F.lit("missing_field"))
        .when(F.exists("_kinds", lambda kind: kind != F.lit("STRING")), F.lit("not_string"))
    )
    return parsed.withColumn("_kinds", kinds).withColumn("reason", reason).drop("_kinds")


def parse_requests(raw: DataFrame, body_col: str = "body", time_col: str = "received_at") -> DataFrame:
    """One row per raw body: ``valid``, the three decoded strings when valid, else the ``reason``."""
    valid = F.col("reason").isNull()
    return with_reasons(raw, body_col).select(
        "request_id",
        F.col(time_col).alias("received_at"),
        valid.alias("valid"),
        *[F.when(valid, json_fields.string_field(F.col("_doc"), f)).alias(f) for f in REQUEST_FIELDS],
        "reason",
    )


def rejected_bodies(raw: DataFrame) -> DataFrame:
    """The invalid rows of ``raw`` with their body and reason, as kept in quarantine."""
    return with_reasons(raw).where(F.col("reason").isNotNull()).select("request_id", "received_at", "body", "reason")


def reject_reason_counts(parsed: DataFrame) -> DataFrame:
    """Invalid bodies per reason: rows (repeats included) and distinct request ids."""
    return (
        parsed.where(~F.col("valid"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("request_id").alias("request_ids"))
    )


def prepare_prompts(requests: DataFrame, provider: str = "gemini", default_model: str = "gemini-2.5-flash-lite") -> DataFrame:
    """The client's send rules: drop blank prompts, label the provider, default an empty model."""
    return requests.where(~is_blank_prompt(F.col("prompt"))).select(
        "request_id",
        F.lit(provider).alias("provider"),
        F.coalesce(F.nullif(F.col("model"), F.lit("")), F.lit(default_model)).alias("model"),
        "prompt",
        "submitted_at",
    )


def first_submissions(requests: DataFrame, time_col: str = "submitted_at") -> DataFrame:
    """One row per request id: the earliest submission, ties by provider, model, prompt (nulls first).

    Adds ``copies`` (rows of that id) and ``edited`` (whether the copies differ in content).
    """
    first = F.min(F.struct(F.col(time_col).alias("t"), *REQUEST_FIELDS))
    content = F.struct(*REQUEST_FIELDS)
    grouped = requests.groupBy("request_id").agg(
        first.alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.min(content).alias("_lo"),
        F.max(content).alias("_hi"),
    )
    return grouped.select(
        "request_id",
        *[F.col("_first")[f].alias(f) for f in REQUEST_FIELDS],
        F.col("_first")["t"].alias(time_col),
        "copies",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("edited"),
    )


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """Redelivered requests collapsed to their first submission, with copy count and edit flag."""
    return first_submissions(requests)


def logged_request_ids(logs: DataFrame) -> DataFrame:
    """Distinct non-null request ids present in the log."""
    return logs.where(F.col("request_id").isNotNull()).select("request_id").distinct()


def unlogged_requests(requests: DataFrame, logs: DataFrame) -> DataFrame:
    """Requests with no log row, one per id at its first submission, with its copy count."""
    pending = requests.join(logged_request_ids(logs), "request_id", "left_anti")
    return first_submissions(pending).drop("edited")


def reconcile_requests_logs(requests: DataFrame, logs: DataFrame) -> DataFrame:
    """Every request id of either side: request rows, log rows, first log id and its state."""
    asked = requests.groupBy("request_id").agg(F.count(F.lit(1)).alias("request_rows"))
    logged = (
        logs.where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("log_rows"), F.min("id").alias("first_log_id"))
    )
    both = asked.join(logged, "request_id", "full_outer").select(
        "request_id",
        F.coalesce("request_rows", F.lit(0)).cast("bigint").alias("request_rows"),
        F.coalesce("log_rows", F.lit(0)).cast("bigint").alias("log_rows"),
        "first_log_id",
    )
    state = (
        F.when(F.col("request_rows") == 0, F.lit("orphan"))
        .when(F.col("log_rows") == 0, F.lit("pending"))
        .when(F.col("log_rows") == 1, F.lit("logged"))
        .otherwise(F.lit("duplicated"))
    )
    return both.withColumn("state", state)


def valid_requests(parsed: DataFrame) -> DataFrame:
    """Valid parsed bodies reduced to one request per id (earliest arrival, ties by content)."""
    valid = parsed.where(F.col("valid")).select("request_id", *REQUEST_FIELDS, "received_at")
    return first_submissions(valid, "received_at").select(
        "request_id", *REQUEST_FIELDS, F.col("received_at").alias("submitted_at")
    )


# Reference SQL (DuckDB) for the request jobs.
FIRST_SUBMISSIONS_SQL = """
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY request_id
                            ORDER BY submitted_at, provider NULLS FIRST, model NULLS FIRST, prompt NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY request_id) AS copies,
         count(DISTINCT (coalesce(provider, chr(0)), coalesce(model, chr(0)), coalesce(prompt, chr(0))))
           OVER (PARTITION BY request_id) AS variants
  FROM requests
)
SELECT request_id, provider, model, prompt, submitted_at, copies, variants > 1 AS edited FROM ranked WHERE rn = 1
"""

UNLOGGED_REQUESTS_SQL = """
WITH pending AS (
  SELECT * FROM requests r
  WHERE NOT EXISTS (SELECT 1 FROM request_logs l WHERE l.request_id = r.request_id)
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY request_id
                            ORDER BY submitted_at, provider NULLS FIRST, model NULLS FIRST, prompt NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY request_id) AS copies
  FROM pending
)
SELECT request_id, provider, model, prompt, submitted_at, copies FROM ranked WHERE rn = 1
"""

REQUEST_LOG_RECONCILIATION_SQL = """
WITH asked AS (SELECT request_id, count(*) AS request_rows FROM requests GROUP BY request_id),
logged AS (
  SELECT request_id, count(*) AS log_rows, min(id) AS first_log_id
  FROM request_logs WHERE request_id IS NOT NULL GROUP BY request_id
)
SELECT coalesce(a.request_id, l.request_id) AS request_id,
       coalesce(a.request_rows, 0) AS request_rows,
       coalesce(l.log_rows, 0) AS log_rows,
       l.first_log_id,
       CASE WHEN coalesce(a.request_rows, 0) = 0 THEN 'orphan'
            WHEN coalesce(l.log_rows, 0) = 0 THEN 'pending'
            WHEN l.log_rows = 1 THEN 'logged' ELSE 'duplicated' END AS state
FROM asked a FULL OUTER JOIN logged l ON a.request_id = l.request_id
"""

SEND_RULES_SQL = r"""
SELECT request_id, 'gemini' AS provider, coalesce(nullif(model, ''), 'gemini-2.5-flash-lite') AS model, prompt, submitted_at
FROM requests
WHERE prompt IS NOT NULL
  AND NOT regexp_full_match(prompt, '[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*')
"""
