from collections import Counter

import brute_force as bf
import pytest

from promptledger.operators import requests
from promptledger.plans import intake as jobs
from promptledger.schemas import RAW_REQUESTS_SCHEMA, REQUESTS_SCHEMA


def _iso(v):
    return v.isoformat() if hasattr(v, "isoformat") else v


# made-up request bodies for the test, several deliberately broken
@pytest.mark.parametrize(
    "body, reason",
    [
        ('{"provider":"g","model":"m","prompt":"p"}', None),
        ('{"provider":"","model":"","prompt":"","extra":1}', None),
        ('{"provider":"g","model":"m","prompt":7}', "not_string"),
        ('{"provider":"g","model":null,"prompt":"p"}', "not_string"),
        ('{"provider":"g","prompt":"p"}', "missing_field"),
        ("[1]", "not_object"),
        ('"just text"', "not_object"),
        ("{bad", "not_json"),
        ("", "not_json"),
        (None, "not_json"),
        ('{"provider":"g","provider":"h","model":"m","prompt":"p"}', "duplicate_key"),
        ('{"provider":"g","model":"m","prompt":"p"} trailing', "not_json"),
        ('{"provider":"g","model":"m","prompt":"p"} ', "not_json"),
        ('{"provider":"g","model":"m","prompt":{"a":1}}', "not_string"),
    ],
)
def test_body_reasons(spark, body, reason):
    raw = spark.createDataFrame([(1, body, None)], RAW_REQUESTS_SCHEMA)
    row = requests.parse_requests(raw).collect()[0]
    assert row.reason == reason
    assert row.valid == (reason is None)


def test_decoded_strings_are_kept_exactly(spark):
    # a made-up body with escapes
    body = '{"provider":" g ","model":"m\\t","prompt":"caf\\u00e9 \\ud83d\\ude00\\n"}'
    raw = spark.createDataFrame([(1, body, None)], RAW_REQUESTS_SCHEMA)
    row = requests.parse_requests(raw).collect()[0]
    assert (row.provider, row.model, row.prompt) == (" g ", "m\t", "café 😀\n")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_python_json(spark, data_root, folder):
    d = str(data_root / folder)
    want = Counter()
    for r in bf.load(d, "raw_requests"):
        reason, fields = bf.reason(r["body"])
        want[(r["request_id"], _iso(r["received_at"]), reason is None) + (fields or (None, None, None)) + (reason,)] += 1
    got = Counter(tuple(_iso(v) for v in r) for r in jobs.parse_requests_job(spark, d).collect())
    assert got == want


@pytest.mark.parametrize(
    "codes, kept",
    [([], False), ([32, 9, 10], False), ([160, 65279], False), ([133], True), ([32, 104, 105, 32], True)],
)
def test_blank_prompts(spark, codes, kept):
    df = spark.createDataFrame([(1, "x", "", "".join(map(chr, codes)), None)], REQUESTS_SCHEMA)
    rows = requests.prepare_prompts(df).collect()
    assert (len(rows) == 1) == kept
    if kept:
        assert rows[0].model == "gemini-2.5-flash-lite" and rows[0].provider == "gemini"


def test_ingest_keeps_one_valid_request_per_id_and_reruns_cleanly(spark, mid_dir, tmp_path):
    out = str(tmp_path / "ingest")
    first = sorted(tuple(r) for r in jobs.ingest_raw_requests_job(spark, mid_dir, out).collect())
    again = sorted(tuple(r) for r in jobs.ingest_raw_requests_job(spark, mid_dir, out).collect())
    assert first == again
    best = {}
    for r in bf.load(mid_dir, "raw_requests"):
        reason, fields = bf.reason(r["body"])
        if reason is None:
            key = (r["received_at"], *[(f is not None, f) for f in fields])
            if r["request_id"] not in best or key < best[r["request_id"]][0]:
                best[r["request_id"]] = (key, fields, r["received_at"])
    want = sorted((rid, *fields, t) for rid, (_, fields, t) in best.items())
    assert first == want
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == sum(1 for r in bf.load(mid_dir, "raw_requests") if bf.reason(r["body"])[0])
    assert set(rejects.columns) >= {"request_id", "body", "reason"}


def test_reject_counts(spark, mid_dir):
    want = {}
    for r in bf.load(mid_dir, "raw_requests"):
        reason, _ = bf.reason(r["body"])
        if reason:
            c = want.setdefault(reason, [0, set()])
            c[0] += 1
            c[1].add(r["request_id"])
    got = {r.reason: (r.rows, r.request_ids) for r in jobs.reject_reason_counts_job(spark, mid_dir).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_resolution_columns_are_typed_even_when_nothing_fails(spark, small_dir):
    schema = {f.name: f.dataType.simpleString() for f in jobs.resolve_models_job(spark, small_dir).schema.fields}
    assert schema == {"request_id": "bigint", "model": "string", "resolved_model": "string", "error": "string"}
