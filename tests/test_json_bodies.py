import json

import pytest

from promptledger.operators.report import normalize_timestamps
from promptledger.operators.requests import parse_requests, rejected_bodies
from promptledger.session import prepare_session
from promptledger.sources.json_lines import read_logs_json, read_logs_json_files

GOOD = '{"provider":"g","model":"m","prompt":"p"}'

# Request bodies made up for the test, and why each is rejected (None: valid).
BODIES = [
    (GOOD, None),
    (f" \n{GOOD}\t", None),
    ('{"provider":"g","model":"m","prompt":"\\u00e9\\n","extra":{"a":1,"a":2}}', None),
    (GOOD + GOOD, "not_json"),
    (GOOD + "," + GOOD, "not_json"),
    (GOOD + ',"k":1', "not_json"),
    (GOOD + " x}", "not_json"),
    (GOOD + "]", "not_json"),
    ("1 2", "not_json"),
    ("1] x", "not_json"),
    ('1,"k":2', "not_json"),
    ("", "not_json"),
    ("  ", "not_json"),
    (None, "not_json"),
    ("null", "not_object"),
    ("[]", "not_object"),
    ('"text"', "not_object"),
    ("1.5", "not_object"),
    ('{"prompt":"a","prompt":"b"}', "duplicate_key"),
    ('{"prompt":"a","pr\\u006fmpt":"b"}', "duplicate_key"),
    ("{}", "missing_field"),
    ('{"provider":"g","model":"m"}', "missing_field"),
    ('{"provider":"g","model":null,"prompt":"p"}', "not_string"),
    ('{"provider":"g","model":"m","prompt":["p"]}', "not_string"),
]


def test_bodies_are_one_json_object_with_three_strings(spark):
    prepare_session(spark)
    rows = [(i, body, None) for i, (body, _) in enumerate(BODIES)]
    raw = spark.createDataFrame(rows, "request_id long, body string, received_at timestamp_ntz")
    parsed = {r.request_id: r for r in parse_requests(raw).collect()}
    assert [parsed[i].reason for i in range(len(BODIES))] == [reason for _, reason in BODIES]
    for i, (body, reason) in enumerate(BODIES):
        want = [None] * 3 if reason else [json.loads(body)[f] for f in ("provider", "model", "prompt")]
        assert [parsed[i].provider, parsed[i].model, parsed[i].prompt] == want
    rejected = {(r.request_id, r.body, r.reason) for r in rejected_bodies(raw).collect()}
    assert rejected == {(i, body, reason) for i, (body, reason) in enumerate(BODIES) if reason}


def test_exported_lines_are_one_json_object(spark):
    prepare_session(spark)
    # Lines made up for the test: only the first and the last are single objects.
    lines = ['{"id":1,"id":2}', '{"id":3}{"id":4}', '{"id":5} x}', "7", '{"id":6,"more":{"a":1,"a":2}}']
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "export_file string, line_no long, line string")
    assert sorted((r.line_no, r.id) for r in read_logs_json(df).collect()) == [(0, 2), (4, 6)]
    assert sorted(r.line_no for r in normalize_timestamps(df).collect()) == [0, 4]


@pytest.mark.parametrize("indent", [None, 2])
def test_a_listing_saved_as_an_array_is_read(spark, tmp_path, indent):
    rows = [{"id": i, "provider": "g", "latency_ms": i / 2, "created_at": "2025-01-02T03:04:05"} for i in range(5)]
    (tmp_path / "listing.json").write_text(json.dumps([*rows, 7, None], indent=indent))
    (tmp_path / "one.json").write_text(json.dumps(rows[0] | {"id": 99}))
    got = read_logs_json_files(spark, str(tmp_path), whole_files=indent is not None).collect()
    assert sorted(r.id for r in got) == [0, 1, 2, 3, 4, 99]
    assert {r.latency_ms for r in got} == {0.0, 0.5, 1.0, 1.5, 2.0}
