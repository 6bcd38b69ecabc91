"""Fixed schemas. Every reader passes one of these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns of a log row, in storage order.
LOG_COLUMNS = ["id", "provider", "model", "prompt", "output", "latency_ms", "status", "created_at"]

# The eight columns of the log listing, in listing order.
LISTING_COLUMNS = ["id", "provider", "model", "latency_ms", "status", "created_at", "prompt", "output"]

# The columns of the invocation response.
RESPONSE_COLUMNS = ["id", "provider", "model", "output", "latency_ms", "created_at"]

LOG_FIELDS = [
    T.StructField("id", T.LongType(), True),
    T.StructField("provider", T.StringType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("prompt", T.StringType(), True),
    T.StructField("output", T.StringType(), True),
    T.StructField("latency_ms", T.DoubleType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("created_at", T.TimestampNTZType(), True),
]

LOG_SCHEMA = T.StructType(LOG_FIELDS)

# A log table as exchanged between jobs: the eight log columns, the caller's request key and the
# write batch.
REQUEST_LOGS_SCHEMA = T.StructType(
    LOG_FIELDS
    + [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("batch_id", T.StringType(), True),
    ]
)

# The Parquet log store: the log columns and request key as data, log_date and batch_id as
# partition columns (written last by the partitioned writer).
STORE_DATA_SCHEMA = T.StructType(LOG_FIELDS + [T.StructField("request_id", T.LongType(), True)])
STORE_SCHEMA = T.StructType(
    STORE_DATA_SCHEMA.fields
    + [
        T.StructField("log_date", T.DateType(), True),
        T.StructField("batch_id", T.StringType(), True),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("provider", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("prompt", T.StringType(), True),
        T.StructField("submitted_at", T.TimestampNTZType(), True),
    ]
)

RAW_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

PROVIDER_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("supported_generation_methods", T.ArrayType(T.StringType(), True), True),
    ]
)

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("export_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

SAVED_FILTERS_SCHEMA = T.StructType(
    [
        T.StructField("filter_id", T.LongType(), True),
        T.StructField("owner", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("provider", T.StringType(), True),
        T.StructField("date_from", T.StringType(), True),
        T.StructField("date_to", T.StringType(), True),
    ]
)

# Typed requests and rejects produced by body validation.
PARSED_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("valid", T.BooleanType(), True),
        T.StructField("provider", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("prompt", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)

# One provider attempt: the request, the model it ran on, and what came back.
ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("provider", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("prompt", T.StringType(), True),
        T.StructField("resolved_model", T.StringType(), True),
        T.StructField("output", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("latency_ms", T.DoubleType(), True),
        T.StructField("finished_at", T.TimestampNTZType(), True),
    ]
)

# One outcome per invoked request.
OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("ok", T.BooleanType(), True),
        T.StructField("id", T.LongType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("resolved_model", T.StringType(), True),
        T.StructField("output", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

# Input tables by name, as found in a data folder.
TABLE_SCHEMAS = {
    "request_logs": REQUEST_LOGS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "raw_requests": RAW_REQUESTS_SCHEMA,
    "provider_models": PROVIDER_MODELS_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "saved_filters": SAVED_FILTERS_SCHEMA,
}
