"""Prompt similarity for caching: exact repeats, near-duplicate pairs, clusters and cache lookup.

Near duplicates are measured on word shingles: a prompt is lower-cased (simple case mapping),
trimmed, its white-space runs collapsed to one space, and its shingles are the distinct runs of
three consecutive words. Similarity is the Jaccard index of two shingle sets.

Pairs are found with an exact prefix-filtering similarity join rather than by comparing every
pair. Prompts go through it as numbers and their shingles as 64-bit hashes, so texts are moved only
for the pairs found. Shingles that no other prompt has are dropped, and the others put in one global
order, rarest first. If two sets have Jaccard index at least ``t``, they share at least
``ceil(t * |A|)`` shingles, so a prompt with fewer shared ones has no partner, and all but the last
``ceil(t * |A|) - 1`` of the others must meet the other set's. A pair that first meets in a shingle
after which too few remain for the overlap it needs is left out at once. The overlap of the
remaining ones is counted, and the result is verified on the exact shingle strings. No pair above
the threshold is missed, and because the shingles joined on are rare, their groups stay small.

Clusters are the connected components of the verified links, found by propagating the smallest
prompt of each component along the links until nothing changes, with each round checkpointed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptledger.functions.text import collapse_white_space, simple_lower, white_space_trim
from promptledger.llm.near_duplicates import shingle_sets
from promptledger.llm.staging import staged
from promptledger.llm.text_arrays import text_slices
from promptledger.session import shared_dir

SHINGLE_WORDS = 3
DEFAULT_THRESHOLD = 0.8


def normalize_prompt(col: Column) -> Column:
    """Lower-case (simple mapping), trim and collapse white space to single spaces."""
    return simple_lower(collapse_white_space(col))


def words_of(norm: Column) -> Column:
    """The space-separated words of a normalized prompt."""
    return F.split(norm, " ")


def shingles(words: Column) -> Column:
    """Distinct runs of three consecutive words (empty below three words).

    The runs are built from three shifted slices of the word array zipped together, so the word
    array is computed once per prompt rather than once per run.
    """
    count = F.size(words)
    runs = F.greatest(count - F.lit(SHINGLE_WORDS - 1), F.lit(0))
    shifted = [F.slice(words, F.lit(1 + k), runs) for k in range(SHINGLE_WORDS)]
    joined = F.transform(F.arrays_zip(*shifted), lambda z: F.concat_ws(" ", z["0"], z["1"], z["2"]))
    return F.when(count >= F.lit(SHINGLE_WORDS), F.array_distinct(joined)).otherwise(F.array().cast("array<string>"))


def content_key(text: Column) -> Column:
    """A fixed-size key for a text (32-byte SHA-256), so long prompts are not copied once per shingle."""
    return F.unhex(F.sha2(text, 256))


def distinct_prompts(prompts: DataFrame, prompt_col: str = "prompt") -> DataFrame:
    """Distinct normalized prompts, written once: a number ``doc``, the text ``norm`` and its number of ``calls``."""
    norms = (
        prompts.where(F.col(prompt_col).isNotNull())
        .groupBy(normalize_prompt(F.col(prompt_col)).alias("norm"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    return staged(norms.select(F.monotonically_increasing_id().alias("doc"), "norm", "calls"), "prompts")


def shingle_hashes(prompts: DataFrame) -> DataFrame:
    """A row per prompt and distinct shingle: ``doc``, the size ``n`` of its set and the shingle's hash."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("norm")):
                hashes, offsets = shingle_sets(texts, SHINGLE_WORDS)
                sizes = np.diff(offsets)
                row = np.repeat(np.arange(len(sizes)), sizes)
                docs = batch.column("doc").slice(texts.first, len(sizes)).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [docs, pa.array(sizes[row].astype(np.int32)), pa.array(hashes.view(np.int64))], ["doc", "n", "shingle"]
                )

    # Shorter prompts have no shingles.
    worded = prompts.where(F.col("norm").like("% " * (SHINGLE_WORDS - 1) + "%"))
    return worded.select("doc", "norm").mapInArrow(read, "doc bigint, n int, shingle bigint")


def _ratio(threshold: float) -> tuple[int, int]:
    """The threshold as written, as a whole-number fraction."""
    return Fraction(str(threshold)).as_integer_ratio()


def _min_overlap(n: Column, threshold: float) -> Column:
    """ceil(threshold * n) in whole numbers."""
    part, whole = _ratio(threshold)
    return ((n * F.lit(part) + F.lit(whole - 1)) / F.lit(whole)).cast("bigint")


def _enough(overlap: Column, n_a: Column, n_b: Column, threshold: float) -> Column:
    """Whether sets of these sizes with this overlap have Jaccard index >= ``threshold``."""
    part, whole = _ratio(threshold)
    return overlap * F.lit(part + whole) >= (n_a + n_b) * F.lit(part)


def possible_partners(prompts: DataFrame, threshold: float) -> DataFrame:
    """Prompts that share enough shingles with others: ``doc``, ``n``, those ``shared`` ones, rarest first, and
    ``first``, how many of these must meet a partner's."""
    rows = shingle_hashes(prompts)
    common = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") > 1)
    shared = rows.join(common, "shingle").repartition("doc").groupBy("doc", "n").agg(
        F.collect_list(F.struct("df", "shingle")).alias("shared")
    )
    first = F.size("shared") - _min_overlap(F.col("n"), threshold) + F.lit(1)
    enough = shared.withColumn("first", first.cast("int")).where(F.col("first") > 0)
    return enough.withColumn("shared", F.sort_array("shared")["shingle"])


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard index of two arrays of distinct elements."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def candidate_pairs(partners: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Numbers ``a < b`` of prompts that may overlap enough: a superset of the similar pairs."""
    rows = partners.select(
        "doc", "n", F.size("shared").alias("m"), F.posexplode(F.slice("shared", F.lit(1), F.col("first"))).alias("at", "shingle")
    ).withColumn("rest", F.col("m") - F.col("at"))
    left, right = (
        rows.select("shingle", F.col("doc").alias(side), F.col("n").alias(f"n_{side}"), F.col("rest").alias(f"rest_{side}"))
        for side in ("a", "b")
    )
    return (
        left.join(right, "shingle")
        .where(
            (F.col("a") < F.col("b"))
            & _enough(F.least("rest_a", "rest_b"), F.col("n_a"), F.col("n_b"), threshold)
        )
        .select("a", "b")
        .distinct()
    )


def similar_pairs(prompts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """All pairs of distinct normalized prompts with Jaccard index >= ``threshold``, exactly.

    ``prompts`` comes from :func:`distinct_prompts`. Returns ``prompt_a < prompt_b`` (code-point order), their
    numbers and ``similarity``.
    """
    partners = staged(possible_partners(prompts, threshold), "partners")
    left, right = (
        partners.select(F.col("doc").alias(side), F.col("n").alias(f"n_{side}"), F.col("shared").alias(f"s_{side}"))
        for side in ("a", "b")
    )
    overlap = F.size(F.array_intersect("s_a", "s_b"))
    met = candidate_pairs(partners, threshold).join(left, "a").join(right, "b")
    pairs = staged(met.where(_enough(overlap, F.col("n_a"), F.col("n_b"), threshold)).select("a", "b"), "pairs")
    found = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    texts = staged(prompts.select("doc", "norm").join(found, "doc"), "similar-prompts")
    worded = texts.withColumn("shingles", shingles(words_of(F.col("norm"))))
    sa, sb = (
        worded.select(F.col("doc").alias(side), F.col("norm").alias(f"t_{side}"), F.col("shingles").alias(f"s_{side}"))
        for side in ("a", "b")
    )
    scored = pairs.join(sa, "a").join(sb, "b").withColumn("similarity", jaccard(F.col("s_a"), F.col("s_b")))
    kept = scored.where(F.col("similarity") >= F.lit(threshold))
    a_first = F.col("t_a") < F.col("t_b")
    return kept.select(
        F.when(a_first, F.col("t_a")).otherwise(F.col("t_b")).alias("prompt_a"),
        F.when(a_first, F.col("t_b")).otherwise(F.col("t_a")).alias("prompt_b"),
        "similarity",
        "a",
        "b",
    )


def near_duplicate_prompts(logs: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Pairs of different logged prompts whose shingle sets have Jaccard index >= ``threshold``."""
    return similar_pairs(distinct_prompts(logs), threshold).select("prompt_a", "prompt_b", "similarity")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node of its component) for every node of ``edges``.

    ``edges`` has columns ``a`` and ``b``. Each round every node takes the smallest label among
    itself and its neighbours, and then the label that its label has, so labels travel twice as far
    each round. The labels are checkpointed each round so lineage stays short, and the loop ends when a
    round changes nothing.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.checkpoint(eager=True)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = labels.checkpoint(eager=True)
    while True:
        offered = both.join(labels.select(F.col("node").alias("b"), F.col("component").alias("offer")), "b").groupBy(
            F.col("a").alias("node")
        ).agg(F.min("offer").alias("offer"))
        nearer = labels.join(offered, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "offer").alias("label")
        ).checkpoint(eager=True)
        further = nearer.select(F.col("node").alias("label"), F.col("label").alias("component"))
        updated = nearer.join(further, "label").select("node", "component", "before").checkpoint(eager=True)
        labels = updated.select("node", "component")
        if updated.where("component < before").isEmpty():
            return labels


def prompt_duplicate_clusters(logs: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Clusters of near-duplicate prompts: members, the cluster's smallest prompt, size and calls.

    Components are found on the prompts' numbers; each component is then named by its smallest
    normalized prompt.
    """
    prompts = distinct_prompts(logs)
    components = connected_components(similar_pairs(prompts, threshold).select("a", "b"))
    members = staged(prompts.join(components.withColumnRenamed("node", "doc"), "doc"), "members")
    named = members.groupBy("component").agg(
        F.min("norm").alias("cluster"), F.count(F.lit(1)).alias("cluster_size"), F.sum("calls").alias("calls")
    )
    return members.select("component", F.col("norm").alias("prompt")).join(named, "component").drop("component")


def _cache_key(logs: DataFrame) -> DataFrame:
    return logs.withColumn("_key_prompt", white_space_trim(F.col("prompt")))


def exact_prompt_cache_hits(logs: DataFrame) -> DataFrame:
    """Calls that repeated an earlier answered (model, trimmed prompt): ``id``, ``source_id``, ``saved_ms``.

    The earliest answered call of each key is a partial aggregate; every call later than it in
    (created_at, id) order is a hit served by it.
    """
    rows = _cache_key(logs.where(F.col("created_at").isNotNull() & F.col("prompt").isNotNull())).where(
        F.col("_key_prompt") != F.lit("")
    )
    answered = F.col("output").isNotNull() & (F.col("output") != F.lit(""))
    first = (
        rows.where(answered)
        .groupBy(F.col("model").alias("_m"), F.col("_key_prompt").alias("_p"))
        .agg(F.min(F.struct("created_at", "id")).alias("_first"))
    )
    joined = rows.join(first, rows["model"].eqNullSafe(first["_m"]) & (rows["_key_prompt"] == first["_p"]))
    later = F.struct("created_at", "id") > F.col("_first")
    return joined.where(later).select("id", F.col("_first")["id"].alias("source_id"), F.col("latency_ms").alias("saved_ms"))


def prompt_cache_savings(logs: DataFrame) -> DataFrame:
    """Per stored model: calls, calls an exact prompt cache would have served, their share, and the
    latency those calls took (what the cache would have saved), from :func:`exact_prompt_cache_hits`."""
    hits = exact_prompt_cache_hits(logs).select("id", F.lit(True).alias("_hit"))
    flagged = logs.select("id", "model", "latency_ms").join(hits, "id", "left")
    hit = F.col("_hit").isNotNull()
    return (
        flagged.groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(hit).alias("cache_hits"),
            F.sum(F.when(hit, F.col("latency_ms"))).alias("saved_ms"),
        )
        .withColumn("hit_share", F.col("cache_hits") / F.col("calls"))
    )


def _model_key(norm: Column) -> Column:
    """One key for the row's ``model`` and a normalized prompt."""
    return content_key(F.concat_ws("\u0000", F.coalesce(F.col("model"), F.lit("\u0001")), norm))


def semantic_cache_lookup(
    requests: DataFrame, logs: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """For each request, the logged answer of the same model whose prompt is most similar.

    Candidates are answered log rows of the same stored model. Prompts of three or more words
    match by shingle Jaccard index >= ``threshold`` (exact prefix-filtering join); shorter prompts
    match only when their normalized text is equal. The best match has the highest similarity,
    then the smallest log id. Returns ``request_id``, ``model``, ``cache_id``, ``similarity`` and the
    reused ``output``; requests without a match are left out.
    """
    answered = logs.where(F.col("prompt").isNotNull() & F.col("output").isNotNull() & (F.col("output") != F.lit("")))
    asked = requests.where(F.col("prompt").isNotNull()).withColumn("norm", normalize_prompt(F.col("prompt")))
    sources = answered.groupBy(_model_key(normalize_prompt(F.col("prompt"))).alias("key")).agg(
        F.min(F.struct("id", "output")).alias("source")
    )
    pairs = similar_pairs(distinct_prompts(answered.select("prompt").union(asked.select("prompt"))), threshold)
    pairs = staged(pairs.select("prompt_a", "prompt_b", "similarity"), "similar-pairs")
    offers = pairs.union(pairs.select("prompt_b", "prompt_a", "similarity")).toDF("norm", "other", "similarity")
    offers = asked.select("model", "norm").join(offers, "norm").select(
        _model_key(F.col("norm")).alias("asked_key"), _model_key(F.col("other")).alias("key"), "similarity"
    )
    similar = offers.distinct().join(sources, "key").groupBy(F.col("asked_key").alias("key")).agg(
        F.max(F.struct("similarity", (-F.col("source.id")).alias("newest_last"), "source")).alias("similar")
    )
    # An equal prompt is as similar as can be; another one with the same shingles wins by a smaller id only.
    equal = F.col("source").isNotNull() & ~F.coalesce(
        (F.col("similar.similarity") == F.lit(1.0)) & (F.col("similar.source.id") < F.col("source.id")), F.lit(False)
    )
    best = F.when(equal, F.col("source")).otherwise(F.col("similar.source"))
    return (
        asked.select("request_id", "model", _model_key(F.col("norm")).alias("key"))
        .join(sources, "key", "left")
        .join(similar, "key", "left")
        .where(F.col("source").isNotNull() | F.col("similar").isNotNull())
        .select(
            "request_id",
            "model",
            best["id"].alias("cache_id"),
            F.when(equal, F.lit(1.0)).otherwise(F.col("similar.similarity")).alias("similarity"),
            best["output"].alias("output"),
        )
    )


# Reference SQL (DuckDB) for the exact cache hits; the trim class is Unicode White_Space spelled out.
EXACT_CACHE_HITS_SQL = r"""
WITH rows AS (
  SELECT id, model, latency_ms, created_at, output,
         regexp_replace(prompt,
           '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS key_prompt
  FROM request_logs WHERE created_at IS NOT NULL AND prompt IS NOT NULL
), firsts AS (
  SELECT model, key_prompt, arg_min(id, (created_at, id)) AS source_id, min((created_at, id)) AS first_at
  FROM rows WHERE output IS NOT NULL AND output <> '' AND key_prompt <> ''
  GROUP BY model, key_prompt
)
SELECT r.id, f.source_id, r.latency_ms AS saved_ms
FROM rows r JOIN firsts f ON r.model IS NOT DISTINCT FROM f.model AND r.key_prompt = f.key_prompt
WHERE (r.created_at, r.id) > f.first_at
"""

CACHE_SAVINGS_BY_MODEL_SQL = r"""
WITH rows AS (
  SELECT id, model, latency_ms, created_at, output,
         regexp_replace(prompt,
           '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS key_prompt
  FROM request_logs WHERE created_at IS NOT NULL AND prompt IS NOT NULL
), firsts AS (
  SELECT model, key_prompt, min((created_at, id)) AS first_at
  FROM rows WHERE output IS NOT NULL AND output <> '' AND key_prompt <> ''
  GROUP BY model, key_prompt
), hits AS (
  SELECT r.id
  FROM rows r JOIN firsts f ON r.model IS NOT DISTINCT FROM f.model AND r.key_prompt = f.key_prompt
  WHERE (r.created_at, r.id) > f.first_at
)
SELECT l.model, count(*) AS calls, count(h.id) AS cache_hits,
       sum(CASE WHEN h.id IS NOT NULL THEN l.latency_ms END) AS saved_ms,
       count(h.id) / count(*) AS hit_share
FROM request_logs l LEFT JOIN hits h ON l.id = h.id
GROUP BY l.model
"""
