"""The log store: compaction, replaced batches and jobs that stop halfway, on rows made up for the tests."""

from datetime import datetime, timedelta

import pytest

from promptledger.schemas import REQUEST_LOGS_SCHEMA
from promptledger.sources import store as stores
from promptledger.sources.store import append_batches, append_logs, compact_store, max_stored_id, read_store


def rows_of(spark, ids, prompt="q", batch=None):
    rows = []
    for i in ids:
        created = None if i % 7 == 0 else datetime(2025, 1, 1) + timedelta(days=i % 5)
        rows.append((i, "p", "m", prompt, None if i % 3 else "", float(i), "ok", created, i % 4 or None, batch))
    return spark.createDataFrame(rows, REQUEST_LOGS_SCHEMA)


def content(spark, path):
    return sorted((r.asDict() for r in read_store(spark, path).collect()), key=lambda r: (r["id"], r["batch_id"]))


def test_compaction_changes_no_row_and_leaves_fewer_files(spark, tmp_path):
    path = str(tmp_path / "store")
    for n in range(6):
        append_logs(rows_of(spark, range(10 * n, 10 * n + 10)), path, f"b {n}/é")
    append_batches(rows_of(spark, [90, 91], batch="x=1"), path)
    before = content(spark, path)
    found = compact_store(spark, path)
    assert content(spark, path) == before and len(before) == 62
    assert found.files_after < found.files_before
    assert compact_store(spark, path) == (found.files_after, found.files_after)
    assert content(spark, path) == before
    sizes = stores.partition_sizes(spark, path).collect()
    assert sum(r.log_rows for r in sizes) == 62 and {r.batch_id for r in sizes} == {r["batch_id"] for r in before}


def test_a_batch_can_be_replaced_after_compaction(spark, tmp_path):
    path = str(tmp_path / "store")
    append_logs(rows_of(spark, range(1, 20)), path, "a")
    append_logs(rows_of(spark, range(20, 30)), path, "b")
    compact_store(spark, path)
    append_logs(rows_of(spark, [50, 51], "new"), path, "a")
    want = [(i, "b") for i in range(20, 30)] + [(50, "a"), (51, "a")]
    for _ in range(2):
        assert [(r["id"], r["batch_id"]) for r in content(spark, path)] == want
        compact_store(spark, path)
    append_logs(rows_of(spark, []), path, "b")
    assert [r["id"] for r in content(spark, path)] == [50, 51]


@pytest.mark.parametrize("job", [lambda s, p: append_logs(rows_of(s, [8, 9]), p, "a"), compact_store])
def test_a_stopped_job_leaves_the_store_as_it_was(spark, tmp_path, monkeypatch, job):
    path = str(tmp_path / "store")
    append_logs(rows_of(spark, range(1, 6)), path, "a")
    append_logs(rows_of(spark, [6]), path, "b")
    before = content(spark, path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(stores, "commit_version", stop)
        with pytest.raises(KeyboardInterrupt):
            job(spark, path)
    (tmp_path / "store" / "versions" / "99-stopped").mkdir()
    assert content(spark, path) == before
    assert len(stores.superseded_writes(spark, path)) == 1
    job(spark, path)
    after = content(spark, path)
    assert after == before if job is compact_store else [r["id"] for r in after] == [6, 8, 9]


def test_the_highest_id_needs_no_scan(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    assert max_stored_id(spark, path) == 0
    append_logs(rows_of(spark, [3, 40]), path, "a")
    append_logs(rows_of(spark, [5]), path, "b")
    monkeypatch.setattr(stores, "read_writes", None)
    assert max_stored_id(spark, path) == 40


def test_compactions_rewrite_old_rows_rarely(spark, tmp_path):
    path = str(tmp_path / "store")
    append_logs(rows_of(spark, range(40)), path, "first")
    compact_store(spark, path)
    for n in range(3):
        append_logs(rows_of(spark, [100 + n]), path, f"b{n}")
        compact_store(spark, path)
    sizes = sorted(w.log_rows for w in stores.current_version(spark, path)[1])
    assert sizes[-1] == 40 and sum(sizes) == 43 and len(sizes) <= 3
