"""Session settings and shared staging for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptledger.session import prepare_session, scratch_path

BATCH_BYTES = 8 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Ready the session for these jobs: code shipped by value and small Arrow batches.

    Python workers then hold about eight megabytes of text at a time, whatever a document's length,
    unless a single document is longer than that.
    """
    prepare_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder once and read it back, cutting its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, used: list[str]) -> tuple[DataFrame, list[Column]]:
    """``df`` with all columns but ``used`` under names that clash with nothing, and what selects the old columns."""
    aside = {name: name if name in used else f"aside_{i}" for i, name in enumerate(df.columns)}
    renamed = df.select(*[F.col(f"`{name}`").alias(new) for name, new in aside.items()])
    return renamed, [F.col(new).alias(name) for name, new in aside.items()]
