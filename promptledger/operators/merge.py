"""Merging logged batches into a store keyed by request id.

A replayed batch logs the same request again under a new id. Merging keeps, per request id, the row
with the smallest id, and keeps every row without a request id once (by its log id). The rule is a
minimum, so merging is order-independent and merging a batch twice changes nothing. The minimum is
a partial aggregate over a struct, so a request id that was replayed very often is still combined
inside each task before the shuffle. The store is bucketed by the merge key so that a merge
rewrites only the buckets its batch touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptledger.schemas import REQUEST_LOGS_SCHEMA
from promptledger.session import shared_dir
from promptledger.sources.store import path_exists

MERGED_COLUMNS = [f.name for f in REQUEST_LOGS_SCHEMA.fields]
DEFAULT_BUCKETS = 64


def merge_rows(rows: DataFrame) -> DataFrame:
    """One row per request id (the smallest id) plus one row per log id for rows without one."""
    rest = [c for c in MERGED_COLUMNS if c != "id"]
    keyed = rows.where(F.col("request_id").isNotNull())
    kept = keyed.groupBy("request_id").agg(F.min(F.struct("id", *[c for c in rest if c != "request_id"])).alias("_row"))
    keyed_out = kept.select(*[F.col("_row")[c].alias(c) if c != "request_id" else F.col(c) for c in MERGED_COLUMNS])
    unkeyed = rows.where(F.col("request_id").isNull())
    unkeyed_out = unkeyed.groupBy("id").agg(F.min(F.struct(*rest)).alias("_row")).select(
        "id", *[F.col("_row")[c].alias(c) for c in rest]
    )
    return keyed_out.select(*MERGED_COLUMNS).unionByName(unkeyed_out.select(*MERGED_COLUMNS))


def merge_bucket(buckets: int) -> Column:
    """The store bucket of a row: a hash of its request id, or of its log id when it has none."""
    return F.pmod(F.xxhash64(*merge_key()), F.lit(buckets)).cast("int")


def merge_key() -> list[Column]:
    """What identifies a row in the store: its request id, or its log id when it has none."""
    return [F.col("request_id").isNull().cast("int"), F.coalesce(F.col("request_id"), F.col("id"))]


def stored_buckets(spark: SparkSession, store_path: str) -> int | None:
    """The bucket count that the store was written with, from its folder names; None when it has no rows."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store_path.rstrip('/')}/buckets=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = list(fs.globStatus(pattern) or [])
    return int(found[0].getPath().getName().split("=")[1]) if found else None


def merge_log_batches(batches: DataFrame, store_path: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge ``batches`` into the merged store at ``store_path`` and return the store as written.

    A new store is partitioned into ``buckets`` hash buckets of the merge key; an existing one keeps the count it
    was created with. Rows with a new key are appended. A bucket is rewritten only where a merged row
    replaces a stored one, so merging newer calls costs their own size in writes. Merged rows are
    checkpointed before any write, so no write reads the files it replaces.
    """
    spark = batches.sparkSession
    shared_dir(spark)
    buckets = stored_buckets(spark, store_path) or buckets
    whole = F.struct("id", *[c for c in MERGED_COLUMNS if c != "id"])

    def keyed(rows: DataFrame) -> DataFrame:
        kind, key = merge_key()
        return rows.withColumn("_kind", kind).withColumn("_key", key)

    stored = read_merged(spark, store_path, with_bucket=True)
    held = keyed(stored).select("_kind", "_key", "bucket", whole.alias("_held"))
    incoming = keyed(merge_rows(batches.select(*MERGED_COLUMNS)).withColumn("bucket", merge_bucket(buckets)))
    # With the bucket in the join key, Spark can skip partitions that a small batch does not touch.
    compared = incoming.join(held, ["_kind", "_key", "bucket"], "left")
    changes = compared.where(F.col("_held").isNull() | (whole < F.col("_held"))).select(
        *MERGED_COLUMNS, "bucket", F.col("_held").isNotNull().alias("_replaces")
    ).checkpoint(eager=True)
    rewritten = [r.bucket for r in changes.where("_replaces").select("bucket").distinct().collect()]
    in_rewritten = F.col("bucket").isin(rewritten)
    if rewritten:
        rows = stored.where(in_rewritten).unionByName(changes.where(in_rewritten).drop("_replaces"))
        merged = merge_rows(rows.drop("bucket")).withColumn("bucket", merge_bucket(buckets)).checkpoint(eager=True)
        _write_buckets(merged, store_path, buckets, "overwrite")
    _write_buckets(changes.where(~in_rewritten).drop("_replaces"), store_path, buckets, "append")
    return read_merged(spark, store_path)


def _write_buckets(rows: DataFrame, store_path: str, buckets: int, mode: str) -> None:
    (
        rows.withColumn("buckets", F.lit(buckets))
        .repartitionByRange("bucket", "request_id", "id")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("buckets", "bucket")
        .parquet(store_path)
    )


def read_merged(spark: SparkSession, store_path: str, with_bucket: bool = False) -> DataFrame:
    """The merged store (empty when absent), with the merge columns and optionally its bucket."""
    layout = [T.StructField(name, T.IntegerType(), True) for name in ("buckets", "bucket")]
    schema = T.StructType(REQUEST_LOGS_SCHEMA.fields + layout)
    if path_exists(spark, store_path):
        stored = spark.read.schema(schema).parquet(store_path)
    else:
        stored = spark.createDataFrame([], schema)
    return stored.select(*MERGED_COLUMNS, *(["bucket"] if with_bucket else []))


# Reference SQL (DuckDB) for merging the whole log: the smallest id per request id, and every row
# without a request id.
MERGED_LOG_SQL = """
SELECT * FROM request_logs
WHERE request_id IS NULL
   OR id IN (SELECT min(id) FROM request_logs WHERE request_id IS NOT NULL GROUP BY request_id)
"""
