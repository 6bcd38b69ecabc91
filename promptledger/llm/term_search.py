"""Ranked search of whole texts for the terms of given items, a term at a time with limited accumulators.

Each task holds an index of some documents and takes an item's terms from the rarest on. A document gets an
accumulator with the first term it holds, but only while the terms still to come could lift a new one to the score of
the item's 20th best so far. After that only documents that have one are followed, with exact scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from promptledger.llm.staging import prepare, staged
from promptledger.llm.text_arrays import IN_TERM, text_slices, words_of

BEST = 20
#: Most item terms held by the driver and each task at once (one item may have more); more items take more passes.
BLOCK_TERMS = 1_000_000


def counted_terms(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each document of a slice: document, term hash and count; and each document's length."""
    terms = words_of(texts, lower=True, within=IN_TERM)
    lengths = np.diff(terms.offsets)
    document = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((terms.hashes, document))
    document, hashes = document[order], terms.hashes[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    starts = np.flatnonzero(fresh)
    return document[starts], hashes[starts].view(np.int64), np.diff(np.append(starts, len(hashes))), lengths


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id``, ``term`` and ``times`` for the terms of every item; equal rows count once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                item, term, times, _ = counted_terms(texts)
                ids = batch.column("item_id").take(pa.array(item + texts.first))
                yield pa.RecordBatch.from_arrays([ids, pa.array(term), pa.array(times)], ["item_id", "term", "times"])

    counted = items.select("item_id", "text").distinct().mapInArrow(count, "item_id bigint, term bigint, times bigint")
    return counted.groupBy("item_id", "term").agg(F.sum("times").alias("times"))


def index_documents(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms ``n`` and, for terms in the sorted ``vocabulary``, their places there and
    counts."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                document, term, counts, lengths = counted_terms(texts)
                place = np.minimum(np.searchsorted(vocabulary, term), len(vocabulary) - 1)
                known = vocabulary[place] == term
                offsets = pa.array(np.searchsorted(document[known], np.arange(len(lengths) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(texts.first, len(lengths)),
                        pa.array(lengths),
                        pa.ListArray.from_arrays(offsets, pa.array(place[known].astype(np.int32))),
                        pa.ListArray.from_arrays(offsets, pa.array(counts[known])),
                    ],
                    ["doc_id", "n", "terms", "counts"],
                )

    schema = "doc_id bigint, n bigint, terms array<int>, counts array<bigint>"
    return documents.select("doc_id", "text").mapInArrow(index, schema)


def best_of_batch(
    item: list[tuple[int, int]], postings: np.ndarray, document: np.ndarray, share: np.ndarray, tops: np.ndarray,
    documents: int, least: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a batch that may be among an item's best, with their scores.

    ``item`` lists (term, weight) from the rarest term on; a term's postings lie between two values of ``postings``,
    ``tops`` is the largest share among them, and ``least`` is the score that others have set so far.
    """
    to_come = [weight * int(tops[term]) for term, weight in item]
    scores = np.zeros(documents, np.int64)
    remaining = sum(to_come)
    open_ = remaining >= least
    for (term, weight), most in zip(item, to_come):
        if open_ and np.count_nonzero(scores) >= BEST:
            least = max(least, int(np.partition(scores, -BEST)[-BEST]))
            open_ = remaining >= least
        found = slice(postings[term], postings[term + 1])
        rows, gains = document[found], weight * share[found]
        if not open_:
            followed = scores[rows] > 0
            rows, gains = rows[followed], gains[followed]
        scores[rows] += gains
        remaining -= most
    rows = np.flatnonzero((scores > 0) & (scores >= least))
    return rows, scores[rows]


def best_documents(index: DataFrame, items: dict[int | None, list[tuple[int, int]]], terms: int, scale: tuple) -> DataFrame:
    """The best documents of every item within each task: ``item_id``, ``doc_id``, ``score``."""
    total, length = scale

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in items}
        for batch in batches:
            batch = batch.filter(batch.column("doc_id").is_valid())
            ids, n = (np.asarray(batch.column(c)) for c in ("doc_id", "n"))
            held = batch.column("terms")
            document = np.repeat(np.arange(len(ids)), np.asarray(held.value_lengths()))
            term, count = np.asarray(held.flatten()), np.asarray(batch.column("counts").flatten())
            order = np.argsort(term, kind="stable")
            term, count, document = term[order], count[order], document[order]
            size = 75 + 25 * n * total // max(length, 1)
            share = 1_000_000_000 * count // (1000 * count + 12 * size[document])
            postings = np.searchsorted(term, np.arange(terms + 1))
            tops = np.zeros(terms, np.int64)
            present = np.flatnonzero(np.diff(postings))
            if len(present):
                tops[present] = np.maximum.reduceat(share, postings[present])
            for item, weighted in items.items():
                scores, found = best[item]
                least = int(scores[-1]) if len(scores) == BEST else 0
                here = [(t, weight) for t, weight in weighted if tops[t]]
                rows, more = best_of_batch(here, postings, document, share, tops, len(ids), least)
                scores, found = np.concatenate([scores, more]), np.concatenate([found, ids[rows]])
                first = np.lexsort((found, -scores))[:BEST]
                best[item] = scores[first], found[first]
        rows = [(item, i, s) for item, (scores, ids) in best.items() for i, s in zip(ids.tolist(), scores.tolist())]
        columns = list(zip(*rows)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def search_block(documents: DataFrame, rows: list[Row]) -> DataFrame:
    """The best documents for one block of items, given by their terms (``item_id``, ``term``, ``times``)."""
    vocabulary = np.unique(np.array([r.term for r in rows], np.int64))
    index = staged(index_documents(documents, vocabulary), "term-index")
    total, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = count
    items: dict = {}
    for item_id, term, times in rows:
        place = int(np.searchsorted(vocabulary, term))
        df = int(frequency[place])
        weight = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
        if df and weight:
            items.setdefault(item_id, []).append((df, place, weight * times))
    ordered = {item: [(place, weight) for _, place, weight in sorted(terms)] for item, terms in items.items()}
    return best_documents(index, ordered, len(vocabulary), (total, length))


def search_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The 20 documents that match each item best: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z as a-z. A document scores for each term
    of the item, repeats included, more for rare terms and for terms that are frequent in it, less if it is long.
    Equal scores rank by ``doc_id``; documents without any of the terms are not ranked.

    Null texts have no terms. Documents without an id count in the statistics but are not ranked; rows that share an
    id are ranked one by one. Equal items count once, and different texts of one ``item_id`` are searched for
    together. Other columns are ignored, and empty tables give no rows.

    Items are searched for in blocks of bounded size; within a block the documents are read once.
    """
    wanted = staged(item_terms(items), "item-terms")
    blocks = math.ceil(wanted.count() / BLOCK_TERMS)
    block = F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1)))
    terms = (wanted.where(block == b).collect() for b in range(blocks))
    found = [search_block(documents, rows) for rows in terms if rows]
    if not found:
        return documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= BEST).select("item_id", "rank", "doc_id", "score")


def search_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    prepare(spark)
    documents, items = (spark.read.parquet(f"{data_dir}/{table}.parquet") for table in ("documents", "benchmark"))
    return search_documents(documents, items)


# Reference SQL (DuckDB) for the ranking of documents by the terms of benchmark items.
BEST_DOCUMENTS_BY_ITEM_SQL = r"""
WITH doc_terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), item_terms AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), lengths AS (SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY doc_id),
scale AS (SELECT count(*)::BIGINT AS big_n, sum(n)::BIGINT AS big_l FROM lengths),
tf AS (SELECT doc_id, term, count(*) AS tf FROM doc_terms WHERE term IN (SELECT term FROM item_terms) GROUP BY ALL),
weights AS (
  SELECT term, floor(1000 * ln((2 * big_n + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM tf, scale GROUP BY term, big_n
), scores AS (
  SELECT item_id, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * big_n) // big_l))))::BIGINT AS score
  FROM item_terms JOIN tf USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), scale
  GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
