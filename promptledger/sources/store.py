"""The call log store: immutable Parquet files, and versions that list which of them count.

Every write goes to a folder of its own, partitioned by ``log_date`` and ``batch_id``. It counts only once a new
version of the store lists it, so a job that stops halfway leaves the store as it was, and a batch that is replaced
shows either its old rows or its new ones. Compaction rewrites small writes as few files per day in the same way.
Files that no version lists any more stay where they are until their owner removes them
(:func:`superseded_writes`). A version also keeps the highest id, so that new rows are numbered without a scan.

One job at a time may write to a store; readers are never disturbed. A store that does not exist yet reads as an empty
table with the full schema. Readers always pass the schema; nothing is inferred.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from promptledger.schemas import LOG_COLUMNS, REQUEST_LOGS_SCHEMA, STORE_SCHEMA

PARTITION_COLUMNS = ["log_date", "batch_id"]
STORE_COLUMNS = LOG_COLUMNS + ["request_id"] + PARTITION_COLUMNS
VERSION_SCHEMA = "folder string, batch_id string, log_rows long, highest_id long, replaced array<string>"


class Write(NamedTuple):
    """A folder of rows that counts: its batch (null: several), and batches in it that were replaced since."""

    folder: str
    batch_id: str | None
    log_rows: int
    highest_id: int | None
    replaced: list[str]


class Compaction(NamedTuple):
    """Data files of the store before and after a compaction."""

    files_before: int
    files_after: int


def _files(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    fs, hadoop_path = _files(spark, path)
    return fs.exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in the folder ``path``; none if it does not exist."""
    fs, hadoop_path = _files(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def current_version(spark: SparkSession, path: str) -> tuple[int, list[Write]]:
    """Number and writes of the newest complete version; 0 and none for a store that does not exist yet."""
    names = [name for name in folder_names(spark, f"{path}/versions") if name.split("-")[0].isdigit()]
    for name in sorted(names, key=lambda n: int(n.split("-")[0]), reverse=True):
        if path_exists(spark, f"{path}/versions/{name}/_SUCCESS"):
            rows = spark.read.schema(VERSION_SCHEMA).json(f"{path}/versions/{name}").collect()
            return int(name.split("-")[0]), [Write(*row) for row in rows]
    return 0, []


def commit_version(spark: SparkSession, path: str, number: int, writes: list[Write]) -> None:
    """Make ``writes`` what the store consists of. It takes effect with the success marker, in one step."""
    listed = spark.createDataFrame(writes, VERSION_SCHEMA).coalesce(1)
    listed.write.option("ignoreNullFields", "false").json(f"{path}/versions/{number}-{uuid.uuid4().hex}")


def read_writes(spark: SparkSession, path: str, writes: list[Write]) -> DataFrame:
    """The rows of ``writes`` that still count, with their partition columns."""
    rows = spark.createDataFrame([], STORE_SCHEMA).select(*STORE_COLUMNS)
    appended = [f"{path}/{w.folder}" for w in writes if w.folder.startswith("appended/") and not w.replaced]
    parts = [spark.read.schema(STORE_SCHEMA).option("basePath", f"{path}/appended").parquet(*appended)] if appended else []
    for w in writes:
        if f"{path}/{w.folder}" not in appended:
            stored = spark.read.schema(STORE_SCHEMA).parquet(f"{path}/{w.folder}")
            parts.append(stored.where(~F.col("batch_id").isin(w.replaced)) if w.replaced else stored)
    for i, part in enumerate(parts):
        rows = rows.union(part.select(*STORE_COLUMNS)) if i else part.select(*STORE_COLUMNS)
    return rows


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row with its partition columns; an absent store gives no rows."""
    return read_writes(spark, path, current_version(spark, path)[1])


def scan_logs(spark: SparkSession, path: str) -> DataFrame:
    """The log at ``path`` (a store folder or a log table file) with the log schema.

    A path that does not exist yet gives zero rows with the same columns and types.
    """
    if path_exists(spark, f"{path}/versions"):
        return read_store(spark, path).select(*[f.name for f in REQUEST_LOGS_SCHEMA.fields])
    if not path_exists(spark, path):
        return spark.createDataFrame([], REQUEST_LOGS_SCHEMA)
    return spark.read.schema(REQUEST_LOGS_SCHEMA).parquet(path)


def as_store_rows(records: DataFrame, batch_id: str) -> DataFrame:
    """Log rows in store layout: the log columns, request key, UTC log date and the batch id."""
    request_id = F.col("request_id") if "request_id" in records.columns else F.lit(None).cast("bigint")
    return records.select(
        *LOG_COLUMNS,
        request_id.alias("request_id"),
        F.to_date("created_at").alias("log_date"),
        F.lit(batch_id).alias("batch_id"),
    )


def write_rows(rows: DataFrame, path: str, folder: str, partition_columns: list[str], batch_id: str | None) -> list[Write]:
    """Write store rows to a new folder and describe it; no rows give no write.

    Rows are range-partitioned on (log_date, created_at), so each task writes a contiguous stretch of days and a busy
    day is split across tasks instead of landing in one.
    """
    folder = f"{folder}/write={uuid.uuid4().hex}"
    written = Observation()
    rows = rows.repartitionByRange("log_date", "created_at")
    rows = rows.observe(written, F.count(F.lit(1)).alias("log_rows"), F.max("id").alias("highest_id"))
    rows.write.partitionBy(*partition_columns).parquet(f"{path}/{folder}")
    found = written.get
    return [Write(folder, batch_id, found["log_rows"], found["highest_id"], [])] if found.get("log_rows") else []


def append_logs(records: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Append ``records`` to the store under ``batch_id`` and return the store as now stored.

    The store is created when absent. Appending a batch id that is already stored replaces that batch on all of its
    days, also those that ``records`` has no row for; a job that stops halfway leaves the old batch in place.
    """
    return replace_batches(as_store_rows(records, batch_id), path, [batch_id])


def append_batches(rows: DataFrame, path: str) -> DataFrame:
    """Append rows that carry their own ``batch_id``, never null, to the store and return the store as now stored.

    Batches that the store holds already get these rows in addition.
    """
    return replace_batches(rows.withColumn("log_date", F.to_date("created_at")).select(*STORE_COLUMNS), path, [])


def replace_batches(rows: DataFrame, path: str, batch_ids: list[str]) -> DataFrame:
    """Put store ``rows`` in the place of all rows of the batches ``batch_ids``, in one step."""
    spark = rows.sparkSession
    added = write_rows(rows, path, "appended", PARTITION_COLUMNS, batch_ids[0] if len(batch_ids) == 1 else None)
    number, writes = current_version(spark, path)
    kept = [
        w._replace(replaced=sorted({*w.replaced, *batch_ids})) if w.batch_id is None else w
        for w in writes
        if w.batch_id not in batch_ids
    ]
    commit_version(spark, path, number + 1, kept + added)
    return read_store(spark, path)


def compact_store(spark: SparkSession, path: str) -> Compaction:
    """Merge the files of single appends into few files per day, across batches. No row changes.

    Takes all appends since the last compaction, and earlier compacted writes that hold no more rows than what is
    taken already. So each row is rewritten a few times in a store's life, not with every compaction, and a store has
    few compacted writes. A batch can still be replaced afterwards. Stopped halfway, the store stays as it was.
    """
    number, writes = current_version(spark, path)
    before = len(read_writes(spark, path, writes).inputFiles())
    taken = [w for w in writes if w.folder.startswith("appended/")]
    if not taken:
        return Compaction(before, before)
    size = sum(w.log_rows for w in taken)
    for w in sorted((w for w in writes if w not in taken), key=lambda w: w.log_rows):
        if w.log_rows <= size:
            taken.append(w)
            size += w.log_rows
    merged = write_rows(read_writes(spark, path, taken), path, "compacted", ["log_date"], None)
    writes = [w for w in writes if w not in taken] + merged
    commit_version(spark, path, number + 1, writes)
    return Compaction(before, len(read_writes(spark, path, writes).inputFiles()))


def superseded_writes(spark: SparkSession, path: str) -> list[str]:
    """Folders of the store that count no longer: replaced or compacted rows, and writes of jobs that stopped.

    Their owner may remove them when no job reads an earlier state or writes to the store.
    """
    live = {w.folder for w in current_version(spark, path)[1]}
    found = [f"{kind}/{name}" for kind in ("appended", "compacted") for name in folder_names(spark, f"{path}/{kind}")]
    return [f"{path}/{folder}" for folder in sorted(found) if folder not in live and "write=" in folder]


def max_stored_id(spark: SparkSession, path: str) -> int:
    """Highest id in the store (0 when empty), as its current version tells it."""
    return max((w.highest_id or 0 for w in current_version(spark, path)[1]), default=0)


def partition_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Data files and log rows per ``log_date`` and ``batch_id``, to find where small appends have piled up."""
    rows = read_store(spark, path).select("log_date", "batch_id", F.input_file_name().alias("file"))
    per_file = rows.groupBy("log_date", "batch_id", "file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("log_date", "batch_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").alias("log_rows")
    )
