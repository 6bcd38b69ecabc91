"""Ranked search over the logged calls."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{Nd}]+"
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def words(text):
    """The lower-cased runs of letters and digits in ``text``."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda word: F.lower(word))


def search_calls(logs: DataFrame, text: str, top: int = 100) -> DataFrame:
    """The ``top`` calls whose prompt and output best match the words of ``text``, by BM25.

    Two passes over the log: one counts rows, words and the rows with each search word, one scores. Returns
    ``rank``, ``id`` and ``score`` (9 decimals); ties rank by id.
    """
    spark = logs.sparkSession
    wanted = sorted(set(spark.range(1).select(words(F.lit(text)).alias("w")).first().w))
    called = F.concat_ws(" ", F.coalesce("prompt", F.lit("")), F.coalesce("output", F.lit("")))
    split = logs.select("id", words(called).alias("words"))

    def times(word: str):
        return F.size(F.filter("words", lambda w: w == F.lit(word)))

    counted = split.select("id", F.size("words").alias("length"), *[times(w).alias(f"f{i}") for i, w in enumerate(wanted)])
    found = [F.count_if(F.col(f"f{i}") > 0).alias(f"f{i}") for i in range(len(wanted))]
    totals = counted.agg(F.count(F.lit(1)).alias("rows"), F.avg("length").alias("length"), *found).first()
    score = F.lit(0.0)
    for i in range(len(wanted)):
        rarity = math.log(1 + (totals.rows - totals[f"f{i}"] + 0.5) / (totals[f"f{i}"] + 0.5))
        f = F.col(f"f{i}")
        damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(totals.length or 1.0))
        score = score + F.when(f > 0, F.lit(rarity * (SATURATION + 1)) * f / (f + damping)).otherwise(0.0)
    matches = counted.where(F.greatest(*[F.col(f"f{i}") for i in range(len(wanted))], F.lit(0), F.lit(0)) > 0)
    best = matches.select("id", F.round(score, 9).alias("score")).orderBy(F.desc("score"), "id").limit(top)
    # At most ``top`` rows are left, so they fit one row's array.
    listed = best.agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "id"))).alias("rows"))
    return listed.select(F.posexplode("rows").alias("place", "row")).select(
        (F.col("place") + 1).cast("bigint").alias("rank"), F.col("row.id").alias("id"), (-F.col("row.s")).alias("score")
    )
