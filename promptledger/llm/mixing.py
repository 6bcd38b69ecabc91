"""Mixing sources to target weights by weighted fair queueing.

Documents of a source queue up in a fixed shuffled order. The n-th word of a source's queue has the virtual
time n / target, so sources advance in proportion to their targets and the whole mix is cut at one virtual
time. Queues repeat for as many passes as a source may be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptledger.llm.staging import prepare, set_aside, staged

WORD = r"[^\x20\x09-\x0D]+"
MAX_PASSES = 3
QUEUE_SLICES = 4096


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for sources by code point, null last (one row per source)."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((rank - 1) % 3 + 1).cast("double"))


def source_targets(sources: DataFrame, budget: Column, max_passes: int = MAX_PASSES) -> DataFrame:
    """Words to take from each source: ``budget`` shared by weight, at most ``max_passes`` times its size.

    ``sources`` has one row per source with ``source_size`` and ``weight``; it is as small as the list of
    weights. What a source can't fill is shared again by weight. Sources fill up in the order of
    limit / weight; the level common to the others follows from running sums in that order.
    """
    limit = F.col("source_size") * F.lit(float(max_passes))
    by_ratio = Window.orderBy(limit / F.col("weight"), "queue")
    everything = Window.partitionBy()
    level = (F.col("budget") - F.col("filled")) / F.col("open_weight")
    return (
        sources.withColumn("budget", budget)
        .withColumn("filled", F.sum(limit).over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)))
        .fillna(0.0, ["filled"])
        .withColumn("open_weight", F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max(F.when(level <= limit / F.col("weight"), level)).over(everything))
        .withColumn("target", F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit))
        .drop("budget", "filled", "open_weight", "level")
    )


def fair_queue(documents: DataFrame, weights=repeating_weights, seed: int = 17) -> DataFrame:
    """Every document's place in its source's queue, and its source's target.

    Adds to ``doc_id``, ``source``: ``size`` (words), ``source_size``, ``target`` and ``served_before``
    (words of its source queued ahead of it). The order within a source is a hash of the id and the seed, so
    it is the same in every run. Running sums go by (source, slice of the hash range), with the sums of
    earlier slices added, so a source with most rows is spread over many tasks. The budget is the sum of all
    sizes. Null texts have size 0; a null source is a source of its own; repeated rows count each.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = staged(
        documents.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            order.alias("order"),
            F.pmod(F.shiftright(order, 40), F.lit(1 << 24)).alias("high"),
        ).select("*", F.floor(F.col("high") * QUEUE_SLICES / (1 << 24)).cast("int").alias("slice")),
        "sizes",
    )
    per_slice = staged(sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slice-sizes")
    sources = weights(per_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size")))
    sources = sources.withColumn("queue", F.xxhash64(F.col("source").isNull(), "source"))
    targets = source_targets(sources, F.sum("source_size").over(Window.partitionBy()))
    earlier = Window.partitionBy("queue").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    queue = F.xxhash64(F.col("source").isNull(), "source")
    slices = (
        per_slice.withColumn("queue", queue)
        .withColumn("slices_before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
        .drop("source", "slice_size")
        .join(targets.drop("source"), "queue")
    )
    within = Window.partitionBy("queue", "slice").orderBy("high", "order", "doc_id", "size")
    ahead = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return (
        sized.withColumn("queue", queue)
        .withColumn("ahead", ahead)
        .join(slices, ["queue", "slice"])
        .withColumn("served_before", F.col("ahead") + F.col("slices_before"))
        .select("doc_id", "source", "size", "source_size", "target", "served_before")
    )


def virtual_finish(copy: Column) -> Column:
    """When a document's ``copy``-th pass (from 0) is served in full: cumulative words over target."""
    return F.try_divide(copy * F.col("source_size") + F.col("served_before") + F.col("size"), F.col("target"))


def words_taken(copy: Column) -> Column:
    """Words of the ``copy``-th pass that lie before virtual time 1, at which the budget is spent."""
    start = copy * F.col("source_size") + F.col("served_before")
    return F.greatest(F.lit(0), F.least(F.col("size"), F.round(F.col("target")).cast("long") - start))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    ends = F.lit(r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(F.split(text, ends, (n + 1).cast("int")), F.lit(1), n.cast("int")), "")


def mix_documents(documents: DataFrame, weights=repeating_weights, max_passes: int = MAX_PASSES) -> DataFrame:
    """The mixed corpus in training order: one row per pass of a document, with the columns of ``documents``.

    Rows are range-sorted by virtual finish time and end where the budget does; the one pass per source that
    the budget cuts keeps its first words only. Documents without words are left out. ``doc_id`` must
    identify a row, or every row of an id comes with every pass of it.
    """
    passes = F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))).alias("mix_pass")
    plan = (
        fair_queue(documents, weights)
        .select("*", passes)
        .withColumn("mix_words", words_taken(F.col("mix_pass")))
        .where("mix_words > 0")
        .select(
            F.col("doc_id").alias("mix_doc"),
            "mix_words",
            (F.col("mix_words") < F.col("size")).alias("mix_cut"),
            virtual_finish(F.col("mix_pass")).alias("mix_finish"),
        )
    )
    documents, as_given = set_aside(documents, ["doc_id", "text"])
    text = F.when(F.col("mix_cut"), first_words(F.col("text"), F.col("mix_words"))).otherwise(F.col("text"))
    joined = documents.join(plan, documents["doc_id"].eqNullSafe(plan["mix_doc"])).withColumn("text", text)
    return joined.orderBy("mix_finish", "doc_id").select(*as_given)


def mix_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes, in order of first service."""
    prepare(spark)
    queue = fair_queue(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = sum((words_taken(F.lit(copy)) for copy in range(1, MAX_PASSES)), words_taken(F.lit(0)))
    return queue.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        taken.alias("taken"),
        "source",
        virtual_finish(F.lit(0)).alias("virtual_finish"),
    ).orderBy("virtual_finish", "doc_id")
