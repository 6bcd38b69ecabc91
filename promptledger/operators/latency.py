"""Latency analytics of the call log: rollups, percentiles, outliers, trends, fits and histograms.

Exact percentiles are computed by ranking, not by gathering a group's values: the timed rows are
range-partitioned on (model, latency, id), numbered globally, and each model's rank of a row is its
global position minus the model's first position. A model holding most of the log is then spread
over many tasks instead of one. Approximate percentiles use Spark's mergeable quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptledger.functions.text import code_points
from promptledger.functions.times import hour_start
from promptledger.operators.sequence import with_positions

# Histogram buckets: label and inclusive lower bound, in ascending order; 'negative' is below 0.
LATENCY_BUCKETS = [
    ("0-100", 0.0),
    ("100-250", 100.0),
    ("250-500", 250.0),
    ("500-1000", 500.0),
    ("1000-2500", 1000.0),
    ("2500-5000", 2500.0),
    ("5000-10000", 5000.0),
    ("10000+", 10000.0),
]


def latency_rollup_hourly(logs: DataFrame) -> DataFrame:
    """Per UTC hour and stored model: calls, timed calls, and mean/min/max latency."""
    return (
        logs.where(F.col("created_at").isNotNull())
        .groupBy(hour_start(F.col("created_at")).alias("hour_start"), "model")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count("latency_ms").alias("timed"),
            F.avg("latency_ms").alias("avg_ms"),
            F.min("latency_ms").alias("min_ms"),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def _ranked_latencies(logs: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Timed rows with ``rank`` (1-based, ascending latency within the group) and the group's ``timed``.

    ``groups`` are the grouping columns (the stored model by default); nulls form their own group.
    """
    groups = groups or ["model"]
    timed = logs.where(F.col("latency_ms").isNotNull()).select("id", *groups, "latency_ms")
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col("latency_ms").asc(), F.col("id").asc()]
    positioned = with_positions(timed, order, "_pos")
    per_group = positioned.groupBy(*[F.col(g).alias(f"_g_{g}") for g in groups]).agg(
        F.count(F.lit(1)).alias("timed"), F.min("_pos").alias("_first")
    )
    same = F.lit(True)
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    return positioned.join(per_group, same).select(
        "id",
        *groups,
        "latency_ms",
        "timed",
        (F.col("_pos") - F.col("_first") + F.lit(1)).alias("rank"),
    )


def _nearest_rank(percent: int):
    """1-based nearest rank ceil(percent / 100 * timed), in exact integer arithmetic."""
    return ((F.col("timed") * F.lit(percent) + F.lit(99)) / F.lit(100)).cast("bigint")


def latency_percentiles_by_model(logs: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p95 and p99 latency per stored model (always observed values)."""
    ranked = _ranked_latencies(logs)
    wanted = {"p50": 50, "p95": 95, "p99": 99}
    picks = ranked.where(F.col("rank").isin(*[_nearest_rank(p) for p in wanted.values()]))
    return picks.groupBy("model").agg(
        F.first("timed").alias("timed"),
        *[F.max(F.when(F.col("rank") == _nearest_rank(p), F.col("latency_ms"))).alias(name) for name, p in wanted.items()],
    )


def model_medians(logs: DataFrame) -> DataFrame:
    """Nearest-rank median latency per stored model."""
    ranked = _ranked_latencies(logs)
    return ranked.where(F.col("rank") == _nearest_rank(50)).select("model", F.col("latency_ms").alias("median_ms"))


def compare_models_on_shared_prompts(logs: DataFrame) -> DataFrame:
    """For each two models, their latency on the prompts both were sent, every prompt weighing the same.

    A model's latency for a prompt is its nearest-rank median there. Only (model, prompt) medians are joined, so a
    prompt that was sent very often adds one row per model.
    """
    usable = F.col("model").isNotNull() & F.col("prompt").isNotNull() & ~F.isnan("latency_ms")
    ranked = _ranked_latencies(logs.where(usable), ["model", "prompt"])
    medians = ranked.where(F.col("rank") == _nearest_rank(50))
    a = medians.select("prompt", F.col("model").alias("model_a"), F.col("latency_ms").alias("a_ms"))
    b = medians.select("prompt", F.col("model").alias("model_b"), F.col("latency_ms").alias("b_ms"))
    return (
        a.join(b, "prompt")
        .where(F.col("model_a") < F.col("model_b"))
        .groupBy("model_a", "model_b")
        .agg(
            F.count(F.lit(1)).alias("shared_prompts"),
            F.avg("a_ms").alias("avg_a_ms"),
            F.avg("b_ms").alias("avg_b_ms"),
            F.count_if(F.col("a_ms") < F.col("b_ms")).alias("a_faster"),
            F.count_if(F.col("b_ms") < F.col("a_ms")).alias("b_faster"),
        )
    )


def latency_outliers(logs: DataFrame, factor: float = 10.0) -> DataFrame:
    """Timed calls with negative latency, or more than ``factor`` times their model's median."""
    medians = model_medians(logs).withColumnRenamed("model", "_model")
    timed = logs.where(F.col("latency_ms").isNotNull()).select("id", "model", "latency_ms")
    joined = timed.join(medians, F.col("model").eqNullSafe(F.col("_model"))).select(
        "id", "model", "latency_ms", "median_ms"
    )
    kind = F.when(F.col("latency_ms") < 0, F.lit("negative")).when(
        F.col("latency_ms") > F.lit(factor) * F.col("median_ms"), F.lit("slow")
    )
    return joined.withColumn("kind", kind).where(F.col("kind").isNotNull())


def latency_daily_by_provider(logs: DataFrame) -> DataFrame:
    """Per UTC day and stored provider label: calls, timed calls, mean and exact nearest-rank
    p50/p95 latency, the provider-level view of the latency chart. Rows without a creation time
    are left out."""
    dated = logs.where(F.col("created_at").isNotNull()).withColumn("day", F.to_date("created_at"))
    volume = dated.groupBy("day", "provider").agg(
        F.count(F.lit(1)).alias("calls"), F.count("latency_ms").alias("timed"), F.avg("latency_ms").alias("avg_ms")
    )
    ranked = _ranked_latencies(dated, ["day", "provider"])
    picks = ranked.where(F.col("rank").isin(_nearest_rank(50), _nearest_rank(95))).groupBy("day", "provider").agg(
        F.max(F.when(F.col("rank") == _nearest_rank(50), F.col("latency_ms"))).alias("p50"),
        F.max(F.when(F.col("rank") == _nearest_rank(95), F.col("latency_ms"))).alias("p95"),
    )
    same = volume["day"].eqNullSafe(picks["day"]) & volume["provider"].eqNullSafe(picks["provider"])
    return volume.join(picks, same, "left").select(
        volume["day"], volume["provider"], "calls", "timed", "avg_ms", "p50", "p95"
    )


def latency_percentiles_approx(logs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per UTC hour and stored model: exact timed count and sketch estimates of p50, p95, p99.

    The quantile sketch is merged across tasks, so no group's values are ever gathered; its rank
    error is at most about ``1 / accuracy`` of the group size (0.1% by default, a tenth of a
    one-percent budget), and its memory per group grows with ``accuracy``.
    """
    quantiles = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        logs.where(F.col("latency_ms").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(hour_start(F.col("created_at")).alias("hour_start"), "model")
        .agg(F.count(F.lit(1)).alias("timed"), quantiles.alias("_q"))
        .select(
            "hour_start",
            "model",
            "timed",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
    )


def latency_length_fit(logs: DataFrame) -> DataFrame:
    """Per stored model, the least-squares line latency = intercept + slope * prompt length, and r2.

    Built from mergeable moments (co-variance and variances), so each model's fit is a partial
    aggregate combined across tasks.
    """
    x = code_points(F.col("prompt")).cast("double")
    rows = logs.where(F.col("model").isNotNull() & F.col("prompt").isNotNull() & F.col("latency_ms").isNotNull())
    moments = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(x).alias("_mx"),
        F.avg("latency_ms").alias("_my"),
        F.var_pop(x).alias("_vx"),
        F.var_pop("latency_ms").alias("_vy"),
        F.covar_pop(x, F.col("latency_ms")).alias("_cxy"),
    )
    fits = (F.col("rows") >= 2) & (F.col("_vx") > 0)
    slope = F.when(fits, F.col("_cxy") / F.col("_vx"))
    intercept = F.when(fits, F.col("_my") - slope * F.col("_mx"))
    r2 = F.when(fits & (F.col("_vy") > 0), (F.col("_cxy") * F.col("_cxy")) / (F.col("_vx") * F.col("_vy")))
    return moments.select("model", "rows", intercept.alias("intercept"), slope.alias("slope"), r2.alias("r2"))


def latency_trend_daily(logs: DataFrame, days: int = 7) -> DataFrame:
    """Per stored model and UTC day: calls, day mean, and the row-weighted mean of the trailing ``days``.

    The trailing window runs over the per-day sums, so each model's window sees at most one row per
    day of the log's time span.
    """
    daily = (
        logs.where(F.col("created_at").isNotNull() & F.col("latency_ms").isNotNull())
        .groupBy("model", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("calls"), F.sum("latency_ms").alias("_sum"))
    )
    trailing = (
        Window.partitionBy("model")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "model",
        "day",
        "calls",
        (F.col("_sum") / F.col("calls")).alias("day_avg_ms"),
        (F.sum("_sum").over(trailing) / F.sum("calls").over(trailing)).alias("avg_7d_ms"),
    )


def latency_bucket(col):
    """The histogram bucket label of a latency: 'null', 'negative' or a range of ``LATENCY_BUCKETS``."""
    expr = F.when(col.isNull(), F.lit("null")).when(col < 0, F.lit("negative"))
    for label, lower in reversed(LATENCY_BUCKETS):
        expr = expr.when(col >= F.lit(lower), F.lit(label))
    return expr


def latency_histogram(logs: DataFrame) -> DataFrame:
    """Calls per stored model and latency bucket, with the bucket's share of the model's calls."""
    grouped = logs.groupBy("model", latency_bucket(F.col("latency_ms")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("calls")
    )
    return grouped.withColumn("share", F.col("calls") / F.sum("calls").over(Window.partitionBy("model")))


# Reference SQL (DuckDB) for the latency jobs.
HOURLY_LATENCY_ROLLUP_SQL = """
SELECT date_trunc('hour', created_at) AS hour_start, model, count(*) AS calls, count(latency_ms) AS timed,
       avg(latency_ms) AS avg_ms, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms
FROM request_logs WHERE created_at IS NOT NULL GROUP BY ALL
"""

NEAREST_RANK_PERCENTILES_SQL = """
WITH ranked AS (
  SELECT model, latency_ms,
         row_number() OVER (PARTITION BY model ORDER BY latency_ms, id) AS rk,
         count(*) OVER (PARTITION BY model) AS n
  FROM request_logs WHERE latency_ms IS NOT NULL
)
SELECT model, max(n) AS timed,
       max(CASE WHEN rk = (50 * n + 99) // 100 THEN latency_ms END) AS p50,
       max(CASE WHEN rk = (95 * n + 99) // 100 THEN latency_ms END) AS p95,
       max(CASE WHEN rk = (99 * n + 99) // 100 THEN latency_ms END) AS p99
FROM ranked GROUP BY model
"""

TEN_TIMES_MEDIAN_OUTLIERS_SQL = """
WITH ranked AS (
  SELECT model, latency_ms,
         row_number() OVER (PARTITION BY model ORDER BY latency_ms, id) AS rk,
         count(*) OVER (PARTITION BY model) AS n
  FROM request_logs WHERE latency_ms IS NOT NULL
), medians AS (
  SELECT model, latency_ms AS median_ms FROM ranked WHERE rk = (50 * n + 99) // 100
)
SELECT l.id, l.model, l.latency_ms, m.median_ms,
       CASE WHEN l.latency_ms < 0 THEN 'negative' ELSE 'slow' END AS kind
FROM request_logs l JOIN medians m ON l.model IS NOT DISTINCT FROM m.model
WHERE l.latency_ms IS NOT NULL AND (l.latency_ms < 0 OR l.latency_ms > 10 * m.median_ms)
"""

DAILY_LATENCY_TREND_SQL = """
WITH daily AS (
  SELECT model, CAST(created_at AS DATE) AS day, count(*) AS calls, sum(latency_ms) AS s
  FROM request_logs WHERE created_at IS NOT NULL AND latency_ms IS NOT NULL GROUP BY ALL
)
SELECT model, day, calls, s / calls AS day_avg_ms,
       sum(s) OVER w / sum(calls) OVER w AS avg_7d_ms
FROM daily
WINDOW w AS (PARTITION BY model ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

LATENCY_BUCKET_SHARES_SQL = """
WITH b AS (
  SELECT model,
         CASE WHEN latency_ms IS NULL THEN 'null' WHEN latency_ms < 0 THEN 'negative'
              WHEN latency_ms >= 10000 THEN '10000+' WHEN latency_ms >= 5000 THEN '5000-10000'
              WHEN latency_ms >= 2500 THEN '2500-5000' WHEN latency_ms >= 1000 THEN '1000-2500'
              WHEN latency_ms >= 500 THEN '500-1000' WHEN latency_ms >= 250 THEN '250-500'
              WHEN latency_ms >= 100 THEN '100-250' ELSE '0-100' END AS bucket
  FROM request_logs
)
SELECT model, bucket, count(*) AS calls, count(*) / sum(count(*)) OVER (PARTITION BY model) AS share
FROM b GROUP BY model, bucket
"""

LEAST_SQUARES_FIT_SQL = """
SELECT model, count(*) AS rows,
       CASE WHEN count(*) >= 2 AND var_pop(length(prompt)) > 0 THEN regr_intercept(latency_ms, length(prompt)) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(length(prompt)) > 0 THEN regr_slope(latency_ms, length(prompt)) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(length(prompt)) > 0 AND var_pop(latency_ms) > 0
            THEN regr_r2(latency_ms, length(prompt)) END AS r2
FROM request_logs
WHERE model IS NOT NULL AND prompt IS NOT NULL AND latency_ms IS NOT NULL
GROUP BY model
"""

DAILY_PROVIDER_LATENCY_SQL = """
WITH dated AS (
  SELECT CAST(created_at AS DATE) AS day, provider, latency_ms, id FROM request_logs WHERE created_at IS NOT NULL
), ranked AS (
  SELECT day, provider, latency_ms,
         row_number() OVER (PARTITION BY day, provider ORDER BY latency_ms, id) AS rk,
         count(*) OVER (PARTITION BY day, provider) AS n
  FROM dated WHERE latency_ms IS NOT NULL
), picks AS (
  SELECT day, provider,
         max(CASE WHEN rk = (50 * n + 99) // 100 THEN latency_ms END) AS p50,
         max(CASE WHEN rk = (95 * n + 99) // 100 THEN latency_ms END) AS p95
  FROM ranked GROUP BY day, provider
), volume AS (
  SELECT day, provider, count(*) AS calls, count(latency_ms) AS timed, avg(latency_ms) AS avg_ms
  FROM dated GROUP BY day, provider
)
SELECT v.day, v.provider, v.calls, v.timed, v.avg_ms, p.p50, p.p95
FROM volume v LEFT JOIN picks p ON v.day = p.day AND v.provider IS NOT DISTINCT FROM p.provider
"""
