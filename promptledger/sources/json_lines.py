"""The log listing as JSON Lines: export and typed re-import.

Each exported line is one JSON object with exactly the listing keys. Absent values are written as
explicit ``null``s, and ``created_at`` is ISO text with a fraction only when it is non-zero and no
zone. Import reads text (a fixed one-column schema, never inferred), keeps only lines that are JSON
objects, takes every field only when it has the expected JSON type, and normalises ``created_at``
to UTC the way the web client reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptledger.functions import json_fields
from promptledger.functions.times import normalize_iso_text
from promptledger.operators.listing import listing_order
from promptledger.schemas import LISTING_COLUMNS, LOG_COLUMNS
from promptledger.sources.store import append_logs


def iso_text(ts: Column) -> Column:
    """ISO 8601 text of a zone-less time; the fraction appears only when it is non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    has_fraction = F.date_format(ts, "SSSSSS") != F.lit("000000")
    return F.when(has_fraction, micros).otherwise(whole)


def listing_json(logs: DataFrame) -> DataFrame:
    """``id`` and ``json``: each log row as one JSON object of the listing keys, nulls explicit."""
    fields = [F.col(c) if c != "created_at" else iso_text(F.col(c)).alias(c) for c in LISTING_COLUMNS]
    return logs.select(
        "id", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"), "created_at"
    )


def export_logs_json(logs: DataFrame, path: str) -> DataFrame:
    """Write the listing as JSON Lines text files under ``path``, newest first, and read them back."""
    spark = logs.sparkSession
    listing_json(logs).orderBy(*listing_order(True)).select(F.col("json").alias("value")).write.mode(
        "overwrite"
    ).text(path)
    return read_exported(spark, path)


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """``id`` and ``json`` of every line of an export folder."""
    lines = spark.read.text(path)
    doc = json_fields.parse(F.col("value"))
    return lines.select(json_fields.integer_field(doc, "id").alias("id"), F.col("value").alias("json"))


def _parsed(lines: DataFrame, line_col: str) -> DataFrame:
    return lines.withColumn("_doc", json_fields.parse(F.col(line_col))).withColumn(
        "_ok", json_fields.is_object(F.col("_doc"))
    )


def read_logs_json(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed log rows from JSON listing lines; lines that are not JSON objects are dropped.

    A missing key, a JSON null or a value of the wrong JSON type gives null.
    """
    keep = [c for c in lines.columns if c != line_col]
    return _log_rows(_parsed(lines, line_col).where(F.col("_ok")), keep)


def _log_rows(parsed: DataFrame, keep: list[str]) -> DataFrame:
    doc = F.col("_doc")
    return parsed.select(
        *keep,
        json_fields.integer_field(doc, "id").alias("id"),
        json_fields.string_field(doc, "provider").alias("provider"),
        json_fields.string_field(doc, "model").alias("model"),
        json_fields.number_field(doc, "latency_ms").alias("latency_ms"),
        json_fields.string_field(doc, "status").alias("status"),
        normalize_iso_text(json_fields.string_field(doc, "created_at")).alias("created_at"),
        json_fields.string_field(doc, "prompt").alias("prompt"),
        json_fields.string_field(doc, "output").alias("output"),
    )


def unreadable_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are not JSON objects: empty, truncated, arrays or scalars."""
    return _parsed(lines, line_col).where(~F.col("_ok")).drop("_doc", "_ok")


def read_logs_json_files(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Typed log rows from saved listings: JSON Lines, or lines that each hold an array of log rows.

    With ``whole_files`` each file is one JSON text, so an array may be spread over many lines; a task then holds
    one file in memory. What is neither an object nor an array of objects is dropped.
    """
    value = F.col("value")
    listed = F.coalesce(json_fields.array_elements(value), F.array(json_fields.parse(value)))
    rows = spark.read.text(path, wholetext=whole_files).select(F.explode(listed).alias("_doc"))
    return _log_rows(rows.where(json_fields.is_object(F.col("_doc"))), [])


def import_saved_listings(responses: DataFrame, store_path: str, quarantine_path: str) -> DataFrame:
    """Rebuild a log store from saved listings (``export_file``, ``response``: one JSON array each).

    Downloads overlap: each log id is stored once, from the first file by name and its first place there. All
    imported rows are one write batch, so importing again replaces them. Returns the log columns as stored.

    What can't be stored goes to ``quarantine_path`` with a ``reason``: elements without a usable id, and responses
    that are no JSON array or have an element over 128 MB (``place`` null, the text stays in ``responses``).
    """
    listed = responses.select("export_file", json_fields.array_elements(F.col("response")).alias("listed"))
    elements = listed.select("export_file", F.posexplode_outer("listed").alias("place", "_doc"), F.col("listed").isNull().alias("broken"))
    elements = elements.where(F.col("broken") | F.col("place").isNotNull())
    rows = _log_rows(elements, ["export_file", "place", "broken", "_doc"])
    unusable = rows.where(F.col("id").isNull()).select(
        "export_file",
        "place",
        F.to_json("_doc").alias("element"),
        F.when(F.col("broken"), "not a readable JSON array").otherwise("no usable id").alias("reason"),
    )
    unusable.write.mode("overwrite").parquet(quarantine_path)
    rest = [c for c in LOG_COLUMNS if c != "id"]
    first = F.min(F.struct("export_file", "place", *rest)).alias("first")
    kept = rows.where(F.col("id").isNotNull()).groupBy("id").agg(first).select("id", *[f"first.{c}" for c in rest])
    return append_logs(kept, store_path, "imported-listings").select(*LOG_COLUMNS)
