from datetime import datetime

import pytest
from comparing import assert_same_rows

from promptledger.operators import report
from promptledger.plans import reporting as jobs
from promptledger.schemas import REQUEST_LOGS_SCHEMA
from pyspark.sql import functions as F


@pytest.mark.parametrize(
    "value, text",
    [
        (465.56, "465.56"), (0.0, "0.00"), (-0.0, "0.00"), (1234.5, "1234.50"), (1.005, "1.00"), (2.675, "2.67"),
        (0.125, "0.13"), (-0.125, "-0.13"), (-0.001, "-0.00"), (1234567.891, "1234567.89"), (0.375, "0.38"),
        (None, ""),
    ],
)
def test_two_decimals_like_the_client(spark, value, text):
    rows = [(1, None, None, None, None, value, None, None, None, None)]
    df = spark.createDataFrame(rows, REQUEST_LOGS_SCHEMA)
    assert report.format_latencies(df).collect()[0].latency == text


def test_history_is_oldest_first_with_defaults(spark):
    rows = [
        (3, "g", None, "p3", None, 1.0, "ok", datetime(2025, 1, 2), None, None),
        (2, "g", "", "p2", "o", None, "ok", datetime(2025, 1, 1), None, None),
        (1, "g", "m", "p1", "o", 2.5, "ok", datetime(2025, 1, 1), None, None),
        (4, "g", "m", "p4", "o", 2.5, "ok", None, None, None),
    ]
    df = spark.createDataFrame(rows, REQUEST_LOGS_SCHEMA).repartition(3)
    got = [(r.id, r.model, r.output, r.latency, r.created) for r in report.history_report(df).collect()]
    assert got == [
        (1, "m", "o", "2.50", "12/31/2024, 06:00:00 PM"),
        (2, "gemini-2.5-flash-lite", "o", "", "12/31/2024, 06:00:00 PM"),
        (3, "gemini-2.5-flash-lite", "", "1.00", "01/01/2025, 06:00:00 PM"),
        (4, "m", "o", "2.50", None),
    ]


def test_history_order_matches_reference(spark, mid_dir):
    df = jobs.history_report_job(spark, mid_dir)
    assert_same_rows(df, mid_dir, report.HISTORY_TABLE_SQL)
    ids = [r.id for r in df.collect()]
    from comparing import duck

    assert ids == [r[0] for r in duck(mid_dir, report.HISTORY_TABLE_SQL)]


def _client_time(text):
    """The client's reading of an ISO creation time, stated in plain Python."""
    import re
    from datetime import timedelta

    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?", text or "")
    if not m:
        return None
    millis = int(((m.group(3) or ".")[1:4]).ljust(3, "0"))
    try:
        base = datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}")
    except ValueError:
        return None
    zone = m.group(4)
    offset = timedelta(0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        offset = sign * timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return base.replace(microsecond=millis * 1000) - offset


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalized_times_match_the_client_rule(spark, data_root, folder):
    import json

    import brute_force as bf

    d = str(data_root / folder)
    want = {}
    for r in bf.load(d, "log_lines"):
        try:
            obj = json.loads(r["line"])
        except (ValueError, TypeError):
            continue
        if not isinstance(obj, dict):
            continue
        text = obj.get("created_at") if isinstance(obj.get("created_at"), str) else None
        want[(r["export_file"], r["line_no"])] = (text, _client_time(text))
    got = {(r.export_file, r.line_no): (r.created_text, r.created_utc) for r in jobs.normalize_timestamps_job(spark, d).collect()}
    assert got == want
