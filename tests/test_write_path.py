"""Batches that are written again, replaced, resumed or merged, on small rows made up for the tests."""

import uuid
from datetime import datetime, timedelta

import pytest

from promptledger.operators import merge
from promptledger.providers import ProviderSpec
from promptledger.schemas import REQUEST_LOGS_SCHEMA, REQUESTS_SCHEMA
from promptledger.session import prepare_session
from promptledger.sources.store import append_logs, read_store

START = datetime(2025, 1, 1)


@pytest.fixture
def calls(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def spec(spark, calls):
    prepare_session(spark)

    def factory():
        class Echo:
            def generate(self, model, prompt):
                calls.add(1)
                if prompt.startswith("!"):
                    raise RuntimeError("refused")
                return f"{model}:{prompt}"

        return Echo()

    return ProviderSpec(factory, None)


def asked(spark, ids, prompt="q{}"):
    rows = [(i, "p", "m", prompt.format(i), START) for i in ids]
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


def log_row(log_id, request_id, day=0, prompt="q"):
    return (log_id, "p", "m", prompt, "a", 1.0, "ok", START + timedelta(days=day), request_id, None)


def ids_of(outcomes):
    return {r.request_id: r.id for r in outcomes.collect()}


def stored(spark, store):
    return {r.request_id: (r.id, r.batch_id) for r in read_store(spark, store).collect()}


def test_a_batch_replaced_by_fewer_days_leaves_no_old_day(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = [log_row(1, 1), log_row(2, 2, day=1), log_row(3, 3, day=2)]
    append_logs(spark.createDataFrame(rows, REQUEST_LOGS_SCHEMA), store, "a b:{1}")
    append_logs(spark.createDataFrame([log_row(9, 9, day=1)], REQUEST_LOGS_SCHEMA), store, "other")
    for kept in (rows[:1], []):
        append_logs(spark.createDataFrame(kept, REQUEST_LOGS_SCHEMA), store, "a b:{1}")
        assert stored(spark, store) == {9: (9, "other")} | {r[8]: (r[0], "a b:{1}") for r in kept}


def test_merging_keeps_the_bucket_count_of_the_store(spark, tmp_path):
    store = str(tmp_path / "merged")
    frame = lambda rows: spark.createDataFrame(rows, REQUEST_LOGS_SCHEMA)
    merge.merge_log_batches(frame([log_row(i + 100, i) for i in range(200)]), store, buckets=16)
    newer = [log_row(i + 1000, i) for i in range(5)] + [log_row(7, 7), log_row(2000, 300), log_row(5, None)]
    for _ in range(2):
        got = merge.merge_log_batches(frame(newer), store, buckets=12)
        want = {i: i + 100 for i in range(200)} | {7: 7, 300: 2000, None: 5}
        assert got.count() == 202 and {r.request_id: r.id for r in got.collect()} == want


def test_rows_without_request_id_merge_in_any_order(spark, tmp_path):
    batches = [spark.createDataFrame([log_row(1, None, prompt=p)], REQUEST_LOGS_SCHEMA) for p in ("b", "a", "c")]
    for name, order in (("x", (0, 1, 2)), ("y", (2, 1, 0)), ("z", (1, 2, 0))):
        for i in order:
            got = merge.merge_log_batches(batches[i], str(tmp_path / name)).collect()
        assert [r.prompt for r in got] == ["a"]
