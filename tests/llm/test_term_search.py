"""Ranked search against SQL that scores every document, and on made-up odd rows."""

import duckdb
import pytest

from promptledger.llm import staging, term_search


def ranked_by_sql(documents, benchmark):
    con = duckdb.connect()
    con.register("documents", documents)
    con.register("benchmark", benchmark)
    return sorted(con.execute(term_search.BEST_DOCUMENTS_BY_ITEM_SQL).fetchall())


def ranked_by_job(documents, benchmark):
    return sorted(tuple(r) for r in term_search.search_documents(documents, benchmark).collect())


@pytest.mark.parametrize("partitions, best", [(1, 20), (7, 20), (3, 1)])
def test_ranking_equals_scoring_every_document(spark, mid_dir, monkeypatch, partitions, best):
    monkeypatch.setattr(term_search, "BEST", best)
    staging.prepare(spark)
    tables = [spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "benchmark")]
    want = [row for row in ranked_by_sql(*[t.toArrow() for t in tables]) if row[1] <= best]
    assert ranked_by_job(tables[0].repartition(partitions), tables[1]) == want


def test_odd_rows_ties_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(term_search, "BLOCK_TERMS", 2)
    staging.prepare(spark)
    texts = ["cat dog", "Cat-dog", "dog " * 3000, None, "", " .,! ", "ÉCAT école", "x1 2y", "the cat", "the", "the the"]
    documents = [(i, t, "a", 1) for i, t in enumerate(texts * 3)] + [(None, "cat", "a", 1)]
    items = [(1, "cat CAT école", "a"), (2, None, "a"), (3, "nowhere", "a"), (4, "the 2Y", "a"), (4, "the 2Y", "a"), (5, "", "a")]
    documents = spark.createDataFrame(documents, "doc_id bigint, text string, item_id string, score int")
    items = spark.createDataFrame(items, "item_id bigint, text string, doc_id string")
    want = ranked_by_sql(documents.toArrow(), items.distinct().toArrow())
    want = [row for row in want if row[2] is not None]
    got = ranked_by_job(documents.repartition(4), items)
    assert {row[0] for row in got} == {1, 4}
    assert [row[2:] for row in got] == [row[2:] for row in want]


def test_empty_tables_give_no_rows(spark):
    staging.prepare(spark)
    documents = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_by_job(documents, items.limit(0)) == []
    assert ranked_by_job(documents.limit(0), items) == []
