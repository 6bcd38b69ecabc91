"""Token totals for every context limit from one exact histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptledger.llm.packing import default_vocabulary
from promptledger.llm.staging import prepare, staged
from promptledger.llm.tokens import read_vocabulary, token_encoder

LENGTH_BLOCK = 1024


def encoded_lengths(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """The number of token ids of every text (null and empty: 0), as a table of one column."""
    vocabulary = read_vocabulary(vocabulary_path)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_ids = token_encoder(vocabulary)
        for batch in batches:
            found = [len(token_ids(text.as_py())) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["tokens"])

    return documents.select("text").mapInArrow(lengths, "tokens bigint")


def length_histogram(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Documents per encoded length, with the suffix sums that answer any context limit.

    One row per ``tokens`` (a length that occurs): ``documents`` of that length, ``documents_from`` and
    ``tokens_from`` (documents at least that long, and their tokens), ``total_documents``, ``total_tokens``,
    ``quantile`` (share of documents no longer than this) and ``truncated_tokens`` (what the corpus holds when
    every document is cut at this length). Sums run inside blocks of lengths, with the sums of longer blocks
    added, so no task sees more than a block. No documents give no rows.
    """
    counts = (
        encoded_lengths(documents, vocabulary_path)
        .groupBy("tokens")
        .agg(F.count("*").alias("documents"))
        .withColumn("block", F.floor(F.col("tokens") / LENGTH_BLOCK))
    )
    counts = staged(counts, "length-histogram")
    longer = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        counts.groupBy("block")
        .agg(F.sum("documents").alias("n"), F.sum(F.col("documents") * F.col("tokens")).alias("t"))
        .select(
            "block",
            F.coalesce(F.sum("n").over(longer), F.lit(0)).alias("documents_above"),
            F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("tokens_above"),
            F.sum("n").over(Window.partitionBy()).alias("total_documents"),
            F.sum("t").over(Window.partitionBy()).alias("total_tokens"),
        )
    )
    down = Window.partitionBy("block").orderBy(F.col("tokens").desc())
    documents_from = F.sum("documents").over(down) + F.col("documents_above")
    tokens_from = F.sum(F.col("documents") * F.col("tokens")).over(down) + F.col("tokens_above")
    shorter = F.col("total_documents") - F.col("documents_from")
    return (
        counts.join(blocks, "block")
        .withColumn("documents_from", documents_from)
        .withColumn("tokens_from", tokens_from)
        .select(
            "tokens",
            "documents",
            "documents_from",
            "tokens_from",
            "total_documents",
            "total_tokens",
            ((shorter + F.col("documents")) / F.col("total_documents")).alias("quantile"),
            (F.col("total_tokens") - F.col("tokens_from") + F.col("tokens") * F.col("documents_from")).alias(
                "truncated_tokens"
            ),
        )
    )


def totals_at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """For each context limit: documents that exceed it, and tokens kept when documents are cut there.

    Both follow from the next longer length that occurs; no longer one means nothing is cut.
    """
    limits = histogram.sparkSession.createDataFrame([(x,) for x in limits], "context_limit bigint")
    over = F.col("tokens") > F.col("context_limit")
    totals = histogram.agg(F.max("total_tokens").alias("total_tokens"))
    cut = limits.join(F.broadcast(histogram.select("tokens", "documents_from", "tokens_from")), over, "left")
    return (
        cut.groupBy("context_limit")
        .agg(F.min(F.struct("tokens", "documents_from", "tokens_from")).alias("next"))
        .join(F.broadcast(totals))
        .select(
            "context_limit",
            F.coalesce("next.documents_from", F.lit(0)).alias("documents_over"),
            (
                F.col("total_tokens")
                - F.coalesce("next.tokens_from", F.lit(0))
                + F.col("context_limit") * F.coalesce("next.documents_from", F.lit(0))
            ).alias("truncated_tokens"),
        )
    )


def length_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact encoded-length histogram of all documents, with suffix sums for every context limit."""
    prepare(spark)
    return length_histogram(spark.read.parquet(f"{data_dir}/documents.parquet"), default_vocabulary())
