"""Documents that share most of their word n-grams, joined by vertical partitioning.

All n-grams have one global order, that of their hashes. It is cut into fragments, the overlap of two documents is
counted in each fragment separately, and the counts are summed per pair. Which pairs are worth counting is read from
the low end of the order: similar documents agree on most of their first n-grams, and so share one of the rarest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptledger.llm.components import connected_components
from promptledger.llm.near_duplicates import shingle_sets
from promptledger.llm.staging import prepare, staged
from promptledger.llm.text_arrays import mix, text_slices

NGRAM_WORDS = 5
FRAGMENTS = 16
#: N-grams at the low end of the order that are compared first.
FIRST = 64
#: Of the 64 first n-grams of two documents together, those with 80 percent in common share fewer than this many once
#: in a hundred thousand million times.
FIRST_SHARED = 27
PERCENT = 80


def set_hashes(hashes: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """Two 64-bit hashes of each document's n-gram set."""
    sums = np.zeros((2, len(hashes) + 1), np.uint64)
    np.cumsum(mix(hashes), out=sums[0, 1:])
    np.cumsum(mix(~hashes), out=sums[1, 1:])
    return [pa.array((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64)) for s in sums]


def ngram_heads(documents: DataFrame, words: int) -> DataFrame:
    """Per document: the size ``n`` of its n-gram set, a 128-bit hash of the set, and its first n-grams."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                hashes, offsets = shingle_sets(texts, words)
                n = np.diff(offsets)
                head = np.arange(len(hashes)) - np.repeat(offsets[:-1], n) < FIRST
                ends = np.concatenate([[0], np.cumsum(np.minimum(n, FIRST))]).astype(np.int32)
                heads = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[head].view(np.int64)))
                ids = batch.column("doc_id").slice(texts.first, len(n))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n, pa.int64()), *set_hashes(hashes, offsets), heads],
                    ["doc_id", "n", "set_a", "set_b", "head"],
                )

    schema = "doc_id bigint, n bigint, set_a bigint, set_b bigint, head array<bigint>"
    return documents.select("doc_id", "text").mapInArrow(read, schema)


def ngram_fragments(documents: DataFrame, words: int) -> DataFrame:
    """Every document's n-grams cut by the global order: ``doc``, ``fragment``, ``ngrams``."""
    cuts = np.arange(FRAGMENTS, dtype=np.uint64) << np.uint64(60)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                hashes, offsets = shingle_sets(texts, words)
                bounds = [a + np.searchsorted(hashes[a:b], cuts) for a, b in zip(offsets[:-1], offsets[1:])]
                ends = pa.array(np.append(np.concatenate(bounds), len(hashes)).astype(np.int32))
                row = pa.array(np.repeat(np.arange(len(bounds)), FRAGMENTS))
                ids = batch.column("doc_id").slice(texts.first, len(bounds)).take(row)
                sizes = pa.array(np.diff(offsets), pa.int64()).take(row)
                fragments = pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(bounds)))
                ngrams = pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [ids, sizes, set_hashes(hashes, offsets)[0].take(row), fragments, ngrams],
                    ["doc_id", "n", "set_a", "fragment", "ngrams"],
                )

    schema = "doc_id bigint, n bigint, set_a bigint, fragment int, ngrams array<bigint>"
    cut_up = documents.select("doc_id", "text").mapInArrow(cut, schema).where(F.size("ngrams") > 0)
    return cut_up.select(F.struct("doc_id", "n", "set_a").alias("doc"), "fragment", "ngrams")


def rare_ngrams(sets: DataFrame) -> DataFrame:
    """For each document the first n-grams by which a similar one can be found: ``doc``, ``hub``, ``ngram``.

    Two similar documents share at least ``needed`` of their first n-grams. If these are sorted by how many documents
    have them, one shared n-gram must come before the last ``needed - 1``. Documents with more n-grams of their own
    than that have no partner and drop out, also if they share a common passage. ``hub`` tells how widely a
    document's n-grams are shared.
    """
    n = F.col("doc.n")
    needed = F.least(F.ceil(n * PERCENT / 100), F.greatest(F.lit(FIRST_SHARED), FIRST - F.floor(n / 4)))
    rows = sets.select("doc", F.explode("head").alias("ngram"))
    common = rows.groupBy("ngram").agg(F.count("*").alias("documents")).where("documents > 1")
    shared = rows.join(common, "ngram").groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("documents", "ngram"))).alias("shared"), F.sum("documents").alias("hub")
    )
    usable = F.size("shared") - needed + 1
    return (
        shared.withColumn("usable", usable.cast("int"))
        .where("usable > 0")
        .select("doc", "hub", F.explode(F.slice("shared", F.lit(1), F.col("usable"))).alias("of"))
        .select("doc", "hub", F.col("of.ngram").alias("ngram"))
    )


def compared(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """For each pair ``a``, ``b`` and fragment the ``overlap`` there, and the n-grams that only ``a`` has (``rest``)."""
    first = fragments.select(F.col("doc").alias("a"), "fragment", F.col("ngrams").alias("of_a"))
    second = fragments.select(F.col("doc").alias("b"), "fragment", F.col("ngrams").alias("of_b"))
    met = pairs.join(first, "a").join(second, ["b", "fragment"], "left")
    rest = F.array_except("of_a", F.coalesce("of_b", F.array().cast("array<bigint>")))
    return met.select("a", "b", "fragment", rest.alias("rest"), (F.size("of_a") - F.size(rest)).alias("overlap"))


def overlaps_of(partial: DataFrame) -> DataFrame:
    """The partial overlaps summed per pair: ``a``, ``b``, ``overlap``."""
    once = partial.groupBy("a", "b", "fragment").agg(F.max("overlap").alias("overlap"))
    return once.groupBy("a", "b").agg(F.sum("overlap").alias("overlap"))


def similar(overlap: Column, a: str, b: str) -> Column:
    """Whether documents ``a`` and ``b`` share at least 80 percent of their union."""
    return 100 * overlap >= PERCENT * (F.col(f"{a}.n") + F.col(f"{b}.n") - overlap)


def links_of(overlaps: DataFrame) -> DataFrame:
    """Ids ``a`` and ``b`` of the similar pairs."""
    return overlaps.where(similar(F.col("overlap"), "a", "b")).select(
        F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")
    )


def own_ngrams(partial: DataFrame, fragments: DataFrame) -> DataFrame:
    """How many n-grams no other document has: ``doc``, ``own`` (none: no row).

    Of a document that was compared with a hub only the ``rest`` is looked at, since the hub has all others.
    """
    hubs = partial.select(F.col("b").alias("doc")).distinct()
    edited = partial.select(F.col("a").alias("doc"), F.col("rest").alias("ngrams")).join(hubs, "doc", "left_anti")
    whole = fragments.join(edited.select("doc").distinct(), "doc", "left_anti").select("doc", "ngrams")
    holders = edited.union(whole).select("doc", F.explode("ngrams").alias("ngram")).groupBy("ngram")
    single = holders.agg(F.count("*").alias("holders"), F.min("doc").alias("doc")).where("holders = 1")
    return single.groupBy("doc").agg(F.count("*").alias("own"))


def pairs_with_hubs(rare: DataFrame) -> DataFrame:
    """Each document with the most widely shared one among those around it: of its n-grams' hubs the commonest."""
    hubs = rare.groupBy("ngram").agg(F.max(F.struct("hub", "doc"))["doc"].alias("b"))
    met = rare.join(hubs, "ngram").where("doc != b").groupBy("doc", "b").agg(F.count("*").alias("times"))
    return met.groupBy(F.col("doc").alias("a")).agg(F.max(F.struct("times", "b"))["b"].alias("b"))


def pairs_by_edits(edits: DataFrame) -> DataFrame:
    """Documents that their hub doesn't join up, each with copies that have one of its edits and few others.

    ``edits`` has the n-grams beyond the hub. For each the copy nearest to the hub is taken, and of those a document
    meets so, the three it meets most often.
    """
    nearest = edits.groupBy("hub_doc", "ngram").agg(F.max(F.struct("kept", "group", "doc")).alias("near"))
    met = edits.join(nearest, ["hub_doc", "ngram"]).where("group != near.group").groupBy("doc", "near.doc")
    met = met.agg(F.count("*").alias("times")).toDF("a", "b", "times")
    best = F.slice(F.sort_array(F.collect_list(F.struct("times", "b")), asc=False), 1, 3)
    return met.groupBy("a").agg(best.alias("best")).select("a", F.explode("best.b").alias("b"))


def apart(first: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of different groups that meet in ``keys``, with columns ``doc_a``, ``doc_b`` and so on.

    In a key's main group, mostly the largest, documents only meet those outside it.
    """
    mixed = first.groupBy(*keys).agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.max(F.struct("wide", "group"))["group"].alias("main")
    )
    rows = staged(first.join(mixed.where("low != high").drop("low", "high"), keys), "apart")
    others = [c for c in rows.columns if c not in keys]
    a, b = (rows.select(*keys, *[F.col(c).alias(f"{c}_{side}") for c in others]) for side in "ab")
    in_order = (F.col("group_b") == F.col("main_b")) | (F.col("doc_a") < F.col("doc_b"))
    return a.where("group_a != main_a").join(b, keys).where((F.col("group_a") != F.col("group_b")) & in_order)


def candidates_of(rare: DataFrame, groups: DataFrame, overlaps: DataFrame, own: DataFrame) -> DataFrame:
    """What is known of each candidate ``doc``: its ``group``, how ``wide`` its n-grams are shared, its hub, the n-grams
    ``kept`` from the hub, and the ``most`` that it can share with any document."""
    hubs = overlaps.select(F.col("a").alias("doc"), F.col("b").alias("hub_doc"), F.col("overlap").alias("kept"))
    return (
        rare.groupBy("doc")
        .agg(F.max("hub").alias("wide"))
        .join(hubs, "doc", "left")
        .join(own, "doc", "left")
        .join(groups, F.col("doc.doc_id") == F.col("node"), "left")
        .select(
            "doc",
            "wide",
            F.coalesce("component", "doc.doc_id").alias("group"),
            F.coalesce("hub_doc", "doc").alias("hub_doc"),
            F.coalesce("kept", "doc.n").alias("kept"),
            (F.col("doc.n") - F.coalesce("own", F.lit(0))).alias("most"),
        )
    )


def pairs_between_groups(rare: DataFrame, edits: DataFrame, about: DataFrame) -> DataFrame:
    """All pairs of documents that may be similar and aren't in one group yet.

    Two documents that were compared with the same hub can share what each shares with the hub, and the n-grams that
    both have beyond it. If the former isn't enough they meet in the latter, their common edits. All others meet in a
    rare n-gram, if both have enough n-grams that aren't theirs alone.
    """
    kept, most = F.least("kept_a", "kept_b"), F.least("most_a", "most_b")
    shared_edits = F.least(F.col("most_a") - F.col("kept_a"), F.col("most_b") - F.col("kept_b"))
    by_edits = apart(edits, ["hub_doc", "ngram"]).where(similar(kept + shared_edits, "doc_a", "doc_b"))
    by_edits = by_edits.groupBy("doc_a", "doc_b", kept.alias("kept")).agg(F.count("*").alias("more"))
    by_edits = by_edits.where(similar(F.col("kept") + F.col("more"), "doc_a", "doc_b"))
    most = F.when(F.col("hub_doc_a") == F.col("hub_doc_b"), kept).otherwise(most)
    by_rarity = apart(rare.select("doc", "ngram").join(about, "doc"), ["ngram"]).where(similar(most, "doc_a", "doc_b"))
    return by_edits.select("doc_a", "doc_b").union(by_rarity.select("doc_a", "doc_b")).distinct().toDF("a", "b")


def join_by_ngrams(documents: DataFrame, words: int = NGRAM_WORDS) -> DataFrame:
    """Group documents whose n-gram sets share at least 80 percent of their union, directly or by a chain.

    Returns a row per row of ``documents`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id`` (the smallest id of its group). A-Z count as a-z; a text with fewer words than an n-gram has its
    whole word sequence as one. Null, empty and blank texts are alone; rows that share an id are in one group, and
    rows without an id are alone. Other columns are ignored, and an empty table gives no rows.

    Equal sets go on as one document. Documents are first compared with the one whose n-grams are the most widely
    shared around them, and then with copies that have the same edits, which joins up groups of edited copies without
    comparing all of them with each other. At last every pair that may be similar and isn't in one group yet is compared.
    """
    heads = staged(ngram_heads(documents, words), "ngram-heads")
    named = heads.where("n > 0 AND doc_id IS NOT NULL")
    one = named.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "n", "head")).alias("one"))
    sets = staged(
        one.select("set_a", "set_b", F.struct("one.doc_id", "one.n", "set_a").alias("doc"), "one.head"), "ngram-sets"
    )
    same = named.join(sets.select("set_a", "set_b", F.col("doc.doc_id").alias("b")), ["set_a", "set_b"])
    rare = staged(rare_ngrams(sets), "rare-ngrams")
    candidates = documents.select("doc_id", "text").join(rare.select("doc.doc_id").distinct(), "doc_id", "left_semi")
    fragments = staged(ngram_fragments(candidates, words), "fragments")
    partial = staged(compared(pairs_with_hubs(rare), fragments), "partial-overlaps")
    overlaps = staged(overlaps_of(partial), "overlaps")
    own = staged(own_ngrams(partial, fragments), "own-ngrams")
    beyond_hub = partial.select(F.col("a").alias("doc"), F.explode("rest").alias("ngram")).distinct()
    links = links_of(overlaps)
    for choose in (lambda edits, about: pairs_by_edits(edits), lambda edits, about: pairs_between_groups(rare, edits, about)):
        about = staged(candidates_of(rare, connected_components(links), overlaps, own), "candidates")
        pairs = staged(choose(beyond_hub.join(about, "doc"), about), "pairs")
        links = staged(links.union(links_of(overlaps_of(compared(pairs, fragments)))), "links")
    groups = connected_components(links.union(same.select(F.col("doc_id").alias("a"), "b")))
    return heads.join(groups, heads["doc_id"] == groups["node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def join_by_ngrams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents grouped by the five-word n-grams they share."""
    prepare(spark)
    return join_by_ngrams(spark.read.parquet(f"{data_dir}/documents.parquet"))
