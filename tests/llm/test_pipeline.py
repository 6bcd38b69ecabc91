"""The corpus pipeline from documents to packed sequences, on made-up texts with odd rows."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from promptledger.llm import staging

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string"


def made_up_documents(seed=6):
    """Good texts, near copies of some, a passage that ten of them share, bad texts, and rows with nulls."""
    rng = random.Random(seed)
    new = lambda n: ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]
    passage, good = new(70), [new(rng.randint(90, 200)) for _ in range(60)]
    good += [words[:40] + ["edited"] + words[41:] for words in good[:10]]
    good += [new(60) + passage + new(60) for _ in range(10)]
    bad = [[word + "$#" for word in new(50)] for _ in range(40)]
    texts = [" ".join(words) for words in good + bad] + [None, ""]
    rows = [(i, text, "en", "ab"[i % 2], len(text or ""), f"own {i}") for i, text in enumerate(texts)]
    labels = [(i, int(i < len(good))) for i in range(len(good) + len(bad))]
    return rows + rows[:2], labels, len(good)


@pytest.fixture
def folder(spark, tmp_path):
    staging.prepare(spark)
    rows, labels, _ = made_up_documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_does_its_work(spark, folder):
    given, _, good = made_up_documents()
    own = {row[0]: row[5] for row in given}
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staging.staged(stage(spark, docs, folder), name.replace(" ", "-"))
        assert docs.columns == [part.split()[0] for part in SCHEMA.split(",")]
        kept[name] = docs.collect()
        assert all(r.n_words == own[r.doc_id] for r in kept[name])
        assert all(r.n_chars == len(r.text) for r in kept[name] if r.text)
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert len(ids["quality classifier"] & set(range(good))) >= 0.95 * good
    assert len(ids["quality classifier"] & set(range(good, good + 40))) <= 2
    assert ids["near duplicates"] & set(range(60, 70)) == set() and set(range(10)) <= ids["near duplicates"]
    lengths = {r.doc_id: len(r.text.split()) for r in kept["repeated passages"] if 70 <= r.doc_id < 80}
    assert sorted(lengths.values()) == [120] * (len(lengths) - 1) + [190]
    pieces = defaultdict(int)
    for piece in corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect():
        pieces[piece.sequence_id] += piece.length
    assert pieces and max(pieces.values()) <= 1024
    assert sum(pieces.values()) == sum(r.length for r in corpus_pipeline.run(spark, folder).collect())


def test_no_documents_give_no_pieces(spark, folder, tmp_path):
    nothing = tmp_path / "nothing"
    spark.createDataFrame([], SCHEMA).write.parquet(f"{nothing}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{nothing}/labels.parquet")
    assert corpus_pipeline.run(spark, str(nothing)).collect() == []
