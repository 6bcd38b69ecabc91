"""Topics of prompts, on prompts made up from planted themes."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from promptledger.operators import topics
from promptledger.plans import analytics
from promptledger.session import prepare_session

THEMES = {
    "cooking": "oven flour butter recipe simmer garlic roast whisk pepper dough",
    "travel": "flight hotel passport luggage beach airport visa tourist ferry hostel",
    "code": "compiler pointer thread kernel python syntax variable loop stack debug",
    "garden": "soil compost seedling prune tomato watering mulch shrub bulb harvest",
}


@pytest.fixture(scope="module")
def themed(spark):
    prepare_session(spark)
    rng = random.Random(4)
    rows = []
    for i in range(400):
        theme = rng.choice(list(THEMES))
        words = rng.sample(THEMES[theme].split(), 5) + rng.sample("please tell me how to do the best thing".split(), 5)
        rng.shuffle(words)
        rows.append((" ".join(words) + f" {i}", theme))
    return rows


def logs_of(spark, rows):
    prompts = [(p, None) for p, _ in rows] + [(None, None), ("", None), (" ?! ", None)] * 2
    return spark.createDataFrame(prompts, "prompt string, created_at timestamp_ntz")


def test_planted_themes_are_found(spark, themed):
    prompts = topics.prompt_words(logs_of(spark, themed))
    found = {r.prompt: r.topic for r in topics.assign_topics(prompts, 8).collect()}
    assert (found[None], found[""], found[" ?! "]) == (0, 0, 0)
    members = defaultdict(list)
    for prompt, theme in themed:
        members[found[prompt]].append(theme)
    right = sum(max(map(themes.count, THEMES)) for themes in members.values())
    assert 0 not in members and right >= 0.98 * len(themed)
    again = topics.assign_topics(prompts.repartition(3, F.rand(7)), 8).collect()
    assert {r.prompt: r.topic for r in again} == found


def test_topics_are_named_by_telling_words(spark, themed):
    rows = topics.prompt_topics(logs_of(spark, themed), 8).collect()
    assert sum(r.calls for r in rows) == len(themed) + 6 and sum(r.share for r in rows) == pytest.approx(1)
    for row in rows:
        words = set(row.words.split())
        assert any(len(words & set(theme.split())) >= 4 for theme in THEMES.values()) if row.topic else not words


def test_every_call_of_the_log_has_a_topic(spark, small_dir):
    rows = analytics.prompt_topics_job(spark, small_dir).collect()
    assert sum(r.calls for r in rows) == spark.read.parquet(f"{small_dir}/request_logs.parquet").count()
    assert topics.prompt_topics(logs_of(spark, []).limit(0)).collect() == []
