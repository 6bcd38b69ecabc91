"""How many provider calls were in flight at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000
SECOND = 1_000_000


def _before(value: str, order: str, *group: str):
    """The sum of ``value`` over the rows of ``group`` that come before this one."""
    return F.coalesce(
        F.sum(value).over(Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def peak_concurrent_calls(logs: DataFrame) -> DataFrame:
    """Per UTC hour with a call in flight: the calls in flight at some moment of it, and the most at one moment.

    A call runs from its creation time less its latency (whole microseconds) up to its creation time, excluded.
    Calls without a creation time or a positive, finite latency are left out. Starts and ends are summed per
    microsecond, second and hour, so no task holds the calls of a busy hour; only the hours, which do not grow
    with the calls, are added up in one task.
    """
    micros = F.floor(F.col("latency_ms") * 1000 + 0.5)
    finite = F.col("latency_ms").isNotNull() & ~F.isnan("latency_ms") & (F.abs("latency_ms") < float("inf"))
    end = F.unix_micros(F.col("created_at").cast("timestamp"))
    calls = logs.where(finite & F.col("created_at").isNotNull() & (micros > 0)).select(
        (end - micros).alias("start"), end.alias("end")
    )
    first_hour = (F.col("start") - F.pmod("start", F.lit(HOUR))).alias("hour")
    last_hour = (F.col("end") - 1 - F.pmod(F.col("end") - 1, F.lit(HOUR))).alias("hour")
    turns = calls.select(
        F.explode(
            F.array(
                F.struct(first_hour, F.lit(1).alias("started"), F.lit(0).alias("ended")),
                F.struct(last_hour, F.lit(0).alias("started"), F.lit(1).alias("ended")),
            )
        ).alias("turn")
    ).select("turn.*")
    busy = turns.groupBy("hour").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    busy = busy.select(
        "hour", (_before("started", "hour") - _before("ended", "hour")).alias("carried"), "started", "ended",
        F.lead("hour").over(Window.orderBy("hour")).alias("next"),
    )
    left = F.col("carried") + F.col("started") - F.col("ended")
    quiet = F.when((left > 0) & (F.col("next") > F.col("hour") + HOUR), F.sequence(F.col("hour") + HOUR, F.col("next") - HOUR, F.lit(HOUR)))
    hours = busy.select("hour", (F.col("carried") + F.col("started")).alias("calls")).unionByName(
        busy.select(F.explode(quiet).alias("hour"), left.alias("calls"))
    )
    # Each hour's first moment counts too, as calls may be in flight before anything changes.
    changes = (
        calls.select(F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("c"))
        .select("c.*")
        .unionByName(hours.select(F.col("hour").alias("at"), F.lit(0).alias("change")))
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
        .select("at", "change", (F.col("at") - F.pmod("at", F.lit(SECOND))).alias("second"))
    )
    seconds = changes.groupBy("second").agg(F.sum("change").alias("change"))
    seconds = seconds.withColumn("hour", F.col("second") - F.pmod("second", F.lit(HOUR)))
    by_hour = seconds.groupBy("hour").agg(F.sum("change").alias("change"))
    by_hour = by_hour.select("hour", _before("change", "hour").alias("hour_level"))
    levels = seconds.withColumn("second_level", _before("change", "second", "hour")).join(by_hour, "hour")
    levels = levels.select("second", "hour", (F.col("hour_level") + F.col("second_level")).alias("level"))
    moments = changes.withColumn("within", _before("change", "at", "second") + F.col("change")).join(levels, "second")
    peaks = moments.groupBy("hour").agg(F.max(F.col("level") + F.col("within")).alias("peak"))
    start = F.timestamp_micros("hour").cast("timestamp_ntz").alias("hour_start")
    return hours.join(peaks, "hour").select(start, "calls", "peak")
