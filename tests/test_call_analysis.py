"""Concurrency, search, model comparison, replay and the prompt cache on rows made up for the tests."""

import math
import random
import re
from collections import defaultdict
from datetime import datetime, timedelta

from promptledger.operators.concurrency import peak_concurrent_calls
from promptledger.operators.latency import compare_models_on_shared_prompts
from promptledger.operators.search import search_calls
from promptledger.schemas import REQUEST_LOGS_SCHEMA
from promptledger.session import prepare_session

START = datetime(2025, 1, 1)


def logs_of(spark, rows):
    """Log rows from (model, prompt, output, latency_ms, created_at)."""
    prepare_session(spark)
    full = [(i, "p", m, p, o, ms, "ok", at, None, None) for i, (m, p, o, ms, at) in enumerate(rows)]
    return spark.createDataFrame(full, REQUEST_LOGS_SCHEMA)


def test_peaks_match_a_scan_of_every_moment(spark):
    rng = random.Random(5)
    minute = 60_000.0
    times = [(rng.choice([1, 7, 30, 60, 200, 400]) * minute, START + timedelta(minutes=30 * rng.randrange(100))) for _ in range(60)]
    times += [(60 * minute, START + timedelta(days=9)), (0.0, START), (-5.0, START), (None, START), (math.nan, START), (math.inf, START), (5.0, None)]
    spans = [(at - timedelta(milliseconds=ms), at) for ms, at in times if at and ms and 0 < ms < math.inf]
    want = {}
    moment = min(s for s, _ in spans).replace(minute=0)
    while moment < max(e for _, e in spans):
        steps = [moment + timedelta(minutes=i) for i in range(60)]
        peak = max(sum(s <= t < e for s, e in spans) for t in steps)
        if peak:
            want[moment] = (sum(s < moment + timedelta(hours=1) and e > moment for s, e in spans), peak)
        moment += timedelta(hours=1)
    got = peak_concurrent_calls(logs_of(spark, [("m", "q", "a", ms, at) for ms, at in times])).collect()
    assert {r.hour_start: (r.calls, r.peak) for r in got} == want and len(got) == len(want)


def test_models_are_compared_prompt_by_prompt(spark):
    rows = [("a", "x", "", ms, START) for ms in (1.0, 2.0, 30.0, 40.0)] + [("b", "x", "", 3.0, START), ("b", "y", "", 1.0, START)]
    rows += [("a", "y", "", 5.0, START), ("a", "z", "", 9.0, START), ("c", "w", "", 1.0, START), (None, "x", "", 1.0, START)]
    rows += [("c", "x", "", math.nan, START), ("c", "x", "", None, START)]
    got = [tuple(r) for r in compare_models_on_shared_prompts(logs_of(spark, rows)).collect()]
    assert got == [("a", "b", 2, 3.5, 2.0, 1, 1)]


def test_search_scores_match_the_formula(spark):
    rng = random.Random(3)
    some = ["Draft", "reminder,", "dates", "caf\u00e9", "x1", "DATES!", "other", "a-b"]
    texts = [(" ".join(rng.choices(some, k=rng.randrange(9))), rng.choice([None, "draft", ""])) for _ in range(150)]
    bags = [re.findall(r"[^\W_]+", f"{p} {o or ''}".lower()) for p, o in texts]
    average = sum(map(len, bags)) / len(bags)
    scores = defaultdict(float)
    for word in {"draft", "reminder", "dates"}:
        df = sum(word in bag for bag in bags)
        for i, bag in enumerate(bags):
            if f := bag.count(word):
                scores[i] += math.log(1 + (len(bags) - df + 0.5) / (df + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(bag) / average))
    want = sorted((-round(score, 9), i) for i, score in scores.items())[:100]
    logs = logs_of(spark, [("m", p, o, 1.0, START) for p, o in texts])
    got = search_calls(logs, "dates Draft, reminder DATES").collect()
    assert [r.id for r in got] == [i for _, i in want] and [r["rank"] for r in got] == list(range(1, len(want) + 1))
    assert all(abs(r.score + s) < 1e-8 for r, (s, _) in zip(got, want))
    assert search_calls(logs, "absent").count() == search_calls(logs, "?!").count() == 0
