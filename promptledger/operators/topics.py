"""What callers ask about: logged prompts grouped into topics, each named by its telling words.

A prompt is the set of its words, weighted by how rare they are among all prompts, and k-means with cosine distance
groups these vectors. Every different prompt counts once, however often it was sent, so a health probe that makes up a
tenth of the log is one point among many.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptledger.operators.invoke import stage
from promptledger.session import scratch_path

TOPICS = 12
VOCABULARY = 1 << 14
#: Words in more than this share of all prompts tell nothing about a topic.
COMMON_SHARE = 0.2
TELLING_WORDS = 5
PARTITIONS = 64


def prompt_words(logs: DataFrame) -> DataFrame:
    """Every different prompt with its different words in lower case, and its number of calls."""
    counted = logs.groupBy("prompt").agg(F.count(F.lit(1)).alias("calls"))
    words = F.regexp_extract_all(F.lower("prompt"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return counted.withColumn("words", F.coalesce(F.array_distinct(words), F.array().cast("array<string>")))


def topic_vocabulary(prompts: DataFrame) -> list[str]:
    """The words that topics are told apart by: the most frequent ones, without those in a fifth of all prompts."""
    total = prompts.count()
    counted = prompts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("prompts"))
    kept = counted.where((F.col("prompts") >= 2) & (F.col("prompts") <= max(2, total * COMMON_SHARE)))
    return [row.word for row in kept.orderBy(F.desc("prompts"), "word").limit(VOCABULARY).collect()]


def assign_topics(prompts: DataFrame, topics: int = TOPICS, seed: int = 1) -> DataFrame:
    """``prompts`` with a ``topic`` from 1, in order of their number of prompts.

    Topic 0 holds prompts without any word of the vocabulary, such as blank ones. The same prompts give the same
    topics, in whatever order they come.
    """
    vocabulary = topic_vocabulary(prompts)
    if not vocabulary:
        return prompts.withColumn("topic", F.lit(0))
    counted = CountVectorizerModel.from_vocabulary(vocabulary, "words", "counts", binary=True).transform(prompts)
    in_order = counted.repartition(PARTITIONS, "prompt").sortWithinPartitions("prompt")
    weighted = IDF(inputCol="counts", outputCol="weighted").fit(in_order).transform(in_order)
    known = F.array_max(vector_to_array("weighted")) > 0
    points = Normalizer(inputCol="weighted", outputCol="features").transform(weighted.where(known))
    if points.isEmpty():
        return prompts.withColumn("topic", F.lit(0))
    model = KMeans(k=topics, seed=seed, distanceMeasure="cosine", predictionCol="cluster").fit(points)
    clustered = model.transform(points).select("prompt", "cluster")
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.min("prompt").alias("first")).collect()
    places = {row.cluster: place for place, row in enumerate(sorted(sizes, key=lambda r: (-r.size, r.first)), 1)}
    place = F.create_map(*[F.lit(x) for pair in places.items() for x in pair])[F.col("cluster")]
    placed = clustered.select(F.col("prompt").alias("_prompt"), place.alias("_topic"))
    return prompts.join(placed, F.col("prompt") == F.col("_prompt"), "left").select(
        *prompts.columns, F.coalesce("_topic", F.lit(0)).alias("topic")
    )


def telling_words(prompts: DataFrame) -> DataFrame:
    """Per ``topic`` the words that are frequent in it and rare elsewhere, most telling first."""
    held = prompts.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n"))
    everywhere = held.groupBy("word").agg(F.sum("n").alias("all"))
    total = prompts.groupBy("topic").agg(F.count(F.lit(1)).alias("size"))
    size = F.sum("size").over(Window.partitionBy())
    scored = held.join(everywhere, "word").join(total.withColumn("total", size), "topic")
    lift = F.col("n") * F.log(F.col("n") * F.col("total") / (F.col("all") * F.col("size")))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("score"), "word"))
    best = scored.withColumn("score", F.round(lift, 9)).withColumn("rank", rank).where(F.col("rank") <= TELLING_WORDS)
    ordered = F.array_sort(F.collect_list(F.struct("rank", "word")))
    return best.where("topic > 0").groupBy("topic").agg(F.array_join(ordered["word"], " ").alias("words"))


def prompt_topics(logs: DataFrame, topics: int = TOPICS) -> DataFrame:
    """Calls per month and topic: ``month``, ``topic``, ``words``, ``calls`` and their ``share`` of the month's calls.

    Every call counts, also those with a null or blank prompt (topic 0, without words) and those without a creation
    time (null month).
    """
    spark = logs.sparkSession
    prompts = stage(prompt_words(logs), scratch_path(spark, "prompt-words"))
    prompts = stage(assign_topics(prompts, topics), scratch_path(spark, "prompt-topics"))
    monthly = logs.groupBy("prompt", F.trunc("created_at", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    found = prompts.select(F.col("prompt").alias("_prompt"), "topic")
    calls = monthly.join(found, F.col("prompt").eqNullSafe(F.col("_prompt"))).groupBy("month", "topic").agg(
        F.sum("n").alias("calls")
    )
    share = F.col("calls") / F.sum("calls").over(Window.partitionBy("month"))
    named = calls.withColumn("share", share).join(telling_words(prompts), "topic", "left")
    return named.select("month", "topic", F.coalesce("words", F.lit("")).alias("words"), "calls", "share")
