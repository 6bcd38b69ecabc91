"""The n-gram join against all pairs of made-up texts."""

import random

import pytest

from promptledger.llm import ngram_join, staging

SCHEMA = "doc_id bigint, text string, n string, component_id string"


def ngrams(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_by_all_pairs(texts, size):
    sets = [(doc_id, ngrams(text, size)) for doc_id, text in texts]
    parent = {doc_id: doc_id for doc_id, _ in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, left) in enumerate(sets):
        for b, right in sets[:i]:
            common = len(left & right)
            if common and 100 * common >= 80 * (len(left) + len(right) - common):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {doc_id: (len(grams), root(doc_id)) for doc_id, grams in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return words


def made_up_texts(seed):
    """Groups of edited copies, chains of edits, notices that differ in a number, texts with a common passage."""
    rng = random.Random(seed)
    new = lambda n: [f"v{rng.randrange(3000)}" for _ in range(n)]
    passage = new(70)
    texts = [[], ["One"], ["one"], ["a", "b"], ["a"] * 400]
    for size in (12, 30, 90, 300, 1500):
        first = new(size)
        texts += [edited(rng, first, rng.randint(0, max(1, size // 40))) for _ in range(12)]
        for _ in range(8):
            first = edited(rng, first, max(1, size // 60))
            texts.append(first)
    texts += [new(40) + passage + new(40) for _ in range(30)] + [new(3) + passage + new(3) for _ in range(10)]
    notice = new(60)
    texts += [notice[:30] + [str(i)] + notice[30:] for i in range(20)]
    rows = [" ".join(t) for t in texts] + [None, " "]
    rng.shuffle(rows)
    return list(enumerate(rows, 1))


@pytest.mark.parametrize("seed, size", [(1, 5), (2, 5), (3, 2)])
def test_groups_equal_those_of_all_pairs(spark, seed, size):
    staging.prepare(spark)
    texts = made_up_texts(seed)
    rows = [(doc_id, text, "a", "b") for doc_id, text in texts]
    documents = spark.createDataFrame(rows + rows[5:7] + [(None, rows[5][1], "a", "b")], SCHEMA).repartition(4)
    found = [tuple(r) for r in ngram_join.join_by_ngrams(documents, size).collect()]
    assert len(found) == len(rows) + 3
    assert [r for r in found if r[0] is None] == [(None, len(ngrams(rows[5][1], size)), None)]
    assert {r[0]: r[1:] for r in found if r[0]} == groups_by_all_pairs(texts, size)


def test_an_empty_table_gives_no_rows(spark):
    staging.prepare(spark)
    assert ngram_join.join_by_ngrams(spark.createDataFrame([], SCHEMA)).collect() == []
