"""Quality rules whose cutoffs are certified to reject few good documents.

A rule rejects a text when a measure of it exceeds a cutoff. Each stratum has its own cutoffs. A part of the labelled
documents chooses them, and the others certify them: an exact binomial test shows that all rules of a stratum together
lose at most a given share of its good documents, at a confidence that holds for all strata at once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptledger.llm.staging import prepare, staged
from promptledger.llm.text_statistics import measures, text_statistics

RULES = ["symbols", "marks", "single_chars", "echoes", "dup_lines"]
CUTOFFS = [c / 20 for c in range(1, 21)]
MAX_FALSE_REJECTION = 0.02
ERROR_RATE = 0.05
#: One labelled document in four chooses cutoffs.
CHOOSING_FOLDS = 4
#: Cutoffs are certified as chosen or, failing that, loosened in this many steps.
STEPS = 10
BASE_WORDS = 10
BASE_REPEAT_PERCENT = 20


def binomial_cdf(k: int, n: int, p: float) -> float:
    """The chance of at most ``k`` successes in ``n`` trials of probability ``p``."""
    if k >= n:
        return 1.0
    log_term = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    term = math.exp(log_term + k * math.log(p) + (n - k) * math.log1p(-p))
    total = term
    while k > 0 and term > total * 1e-17:
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
        total += term
    return min(total, 1.0)


def chosen_cutoffs(labelled: DataFrame, limit: float) -> DataFrame:
    """Per stratum the cutoff of each rule that best tells bad from good: ``of`` and a column per rule.

    A rule may lose its part of ``limit`` here. It has no cutoff (null) if none catches more bad than good documents.
    """
    options = [
        F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), (F.col(rule) > cutoff).alias("hit"))
        for rule in RULES
        for cutoff in CUTOFFS
    ]
    tested = labelled.select("stratum", "good", F.explode(F.array(*options)).alias("option"))
    hit, good = F.col("option.hit"), F.col("good")
    counts = tested.groupBy("stratum", "option.rule", "option.cutoff").agg(
        F.count_if(good).alias("n"), F.count_if(hit & good).alias("lost"), F.count_if(hit & ~good).alias("caught")
    )
    gain = F.col("caught") - F.col("lost")
    useful = counts.where((gain > 0) & (F.col("lost") <= limit / len(RULES) * F.col("n")))
    best = useful.groupBy("stratum").pivot("rule", RULES).agg(F.max_by("cutoff", F.struct(gain, "cutoff")))
    return best.withColumnRenamed("stratum", "of")


def rejected(cutoffs: str, looser: int | Column = 0) -> Column:
    """Whether any rule exceeds its cutoff in the struct ``cutoffs``, moved ``looser`` steps of ten towards 1."""
    broken = F.lit(False)
    for rule in RULES:
        cutoff = F.col(f"{cutoffs}.{rule}")
        broken = broken | F.coalesce(F.col(rule) > cutoff + (1 - cutoff) * looser / STEPS, F.lit(False))
    return broken


def certified_cutoffs(
    labelled: DataFrame, limit: float = MAX_FALSE_REJECTION, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Certified cutoffs: ``of`` (the stratum), ``cutoffs`` (one per rule, null if unused) and ``looser``, their steps.

    ``labelled`` has ``doc_id``, ``stratum``, ``good`` (boolean) and a column per rule. Documents that chose the cutoffs
    take no part in certifying them. If the rules of a stratum together reject k of n good documents, they are
    certified if k or fewer would be rejected with probability at most ``error_rate`` / strata were the true share
    ``limit``. The loosest cutoffs are tested first and k only grows on the way, so testing several steps needs no
    further correction. A stratum without certified cutoffs has no row; with fewer than about 200 good documents
    nothing is certified.
    """
    chooses = F.crc32(F.concat(F.lit("cutoffs:"), F.col("doc_id").cast("string"))) % CHOOSING_FOLDS == 0
    chosen = chosen_cutoffs(labelled.where(chooses), limit).select("of", F.struct(*RULES).alias("cutoffs"))
    chosen = staged(chosen, "chosen-cutoffs")
    strata = max(chosen.count(), 1)
    good = labelled.where(~chooses & F.col("good")).join(chosen, F.col("stratum").eqNullSafe(F.col("of")))
    lost = F.array(*[F.count_if(rejected("cutoffs", step)) for step in range(STEPS)])
    counts = good.groupBy("of", "cutoffs").agg(F.count("*").alias("n"), lost.alias("lost"))

    def least_step(n, lost):
        return next((step for step, k in enumerate(lost) if binomial_cdf(k, n, limit) <= error_rate / strata), None)

    return counts.select("of", "cutoffs", F.udf(least_step, "int")("n", "lost").alias("looser")).where("looser IS NOT NULL")


def base_failed() -> Column:
    """Texts too short, or mostly made of repeated five-word windows, fail without any learned cutoff."""
    repeated = 100 * F.col("n_repeat_words") > BASE_REPEAT_PERCENT * F.col("n_words")
    return (F.col("n_words") < BASE_WORDS) | repeated


def apply_quality_rules(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Statistics of every whole text, whether it fails the base rules, and whether it is ``kept``.

    ``documents`` has ``doc_id``, ``text`` and the stratum column; ``labels`` has ``doc_id`` and ``quality`` (1
    good, 0 bad; others are skipped). One row per row of ``documents``. Null texts count as empty and fail the
    base rules. A null stratum is a stratum; one without enough labels has no cutoffs, so only the base rules
    apply there. Texts that fail the base rules take no part in finding cutoffs.
    """
    texts = documents.select("doc_id", F.col(stratum).alias("stratum"), "text")
    counted = staged(text_statistics(texts, ["doc_id", "stratum"]), "text-statistics")
    found = measures()
    measured = counted.select("*", base_failed().alias("base_failed"), *[found[r].alias(r) for r in RULES])
    known = labels.where("quality IN (0, 1)").select("doc_id", (F.col("quality") == 1).alias("good"))
    cutoffs = staged(certified_cutoffs(measured.where("NOT base_failed").join(known, "doc_id")), "cutoffs")
    return measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left").withColumn(
        "kept", ~F.col("base_failed") & ~rejected("cutoffs", F.col("looser"))
    )


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and the verdict of the certified quality rules of its language."""
    prepare(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    judged = apply_quality_rules(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "stratum", *RULES)
