"""Importing saved listings and reporting on the store, on rows made up for the tests."""

import json
from datetime import datetime

from promptledger.schemas import REQUEST_LOGS_SCHEMA
from promptledger.session import prepare_session
from promptledger.sources.json_lines import import_saved_listings
from promptledger.sources.store import append_logs, partition_sizes


def test_overlapping_listings_store_each_id_once(spark, tmp_path):
    prepare_session(spark)
    first = [{"id": 1, "prompt": "a", "created_at": "2025-01-02T03:04:05Z"}, {"id": 1, "prompt": "b"}, {"id": "2"}, 5, None]
    second = [{"id": 3, "prompt": "a"}, {"id": 1, "prompt": "c"}]
    responses = [("f1", json.dumps(first)), ("f2", json.dumps(second, indent=1)), ("f3", "[]")]
    store, quarantine = str(tmp_path / "store"), str(tmp_path / "unusable")
    for order in (responses, responses[::-1]):
        rows = spark.createDataFrame(order, "export_file string, response string")
        got = import_saved_listings(rows, store, quarantine).collect()
        assert sorted((r.id, r.prompt, r.created_at) for r in got) == [(1, "a", datetime(2025, 1, 2, 3, 4, 5)), (3, "a", None)]
        assert spark.read.parquet(quarantine).count() == 3


def test_responses_that_are_no_array_are_kept_aside(spark, tmp_path):
    prepare_session(spark)
    broken = [("cut", '[{"id": 7}, {"id"'), ("object", '{"id": 8}'), ("two", '[{"id": 9}] [{"id": 10}]'), ("none", None)]
    long = [("long", json.dumps([{"id": i, "prompt": "x" * i} for i in range(1, 2001)]))]
    rows = spark.createDataFrame(broken + long, "export_file string, response string")
    got = import_saved_listings(rows, str(tmp_path / "store"), str(tmp_path / "aside")).collect()
    assert sorted((r.id, r.prompt) for r in got) == [(i, "x" * i) for i in range(1, 2001)]
    aside = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert {(r.export_file, r.reason) for r in aside} == {(name, "not a readable JSON array") for name, _ in broken}


def test_partition_sizes_count_files_and_rows(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = [(i, "p", "m", "q", "a", 1.0, "ok", at, None, None) for i, at in enumerate([datetime(2025, 1, 1)] * 3 + [None])]
    append_logs(spark.createDataFrame(rows, REQUEST_LOGS_SCHEMA), store, "a ")
    append_logs(spark.createDataFrame(rows[:1], REQUEST_LOGS_SCHEMA), store, "A")
    got = {(str(r.log_date), r.batch_id): (r.files, r.log_rows) for r in partition_sizes(spark, store).collect()}
    assert {k: n for k, (_, n) in got.items()} == {("2025-01-01", "a "): 3, ("None", "a "): 1, ("2025-01-01", "A"): 1}
    assert all(1 <= files <= n for files, n in got.values())
