"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. The result of one is written as Parquet and read
back as the next one's ``docs``; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptledger.llm.mixing import mix_documents
from promptledger.llm.near_duplicates import keep_one_of_each_group
from promptledger.llm.packing import default_vocabulary, pack_documents
from promptledger.llm.repeated_passages import remove_repeated_passages
from promptledger.llm.rule_ensemble import keep_good_documents
from promptledger.llm.staging import prepare, set_aside, staged


def with_lengths(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(*columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    prepare(spark)
    return keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    prepare(spark)
    return keep_one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages of 50 words and more out of all documents but the first that has them."""
    prepare(spark)
    texts, as_given = set_aside(docs, ["doc_id", "text"])
    return with_lengths(remove_repeated_passages(texts).select(*as_given), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target shares, in training order."""
    prepare(spark)
    return with_lengths(mix_documents(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the tokenised documents into pieces and place them in training sequences."""
    prepare(spark)
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` of a data folder; the pieces of the packed sequences."""
    prepare(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
