"""A quality classifier made of readable rules.

Small decision trees are grown on text measures, every path in them becomes a conjunctive rule, and a lasso
logistic regression keeps the few rules that matter. The result is a plain column expression.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptledger.llm.staging import prepare, staged
from promptledger.llm.text_statistics import measures, text_statistics

TREES = 12
TREE_DEPTH = 3
LASSO = 0.001
KEEP_SCORE = 0.3
HOLDOUT_FOLDS = 5


class Condition(NamedTuple):
    """A bound on one measure: at most ``cutoff``, or above it."""

    measure: str
    above: bool
    cutoff: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value > self.cutoff if self.above else value <= self.cutoff


class RuleEnsemble(NamedTuple):
    """Weighted rules; a rule is a tuple of conditions that all hold."""

    intercept: float
    rules: list[tuple[float, tuple[Condition, ...]]]

    def score(self) -> Column:
        """The probability of good quality, from 0 to 1, over the measure columns."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...]) -> Column:
    column = rule[0].column()
    for condition in rule[1:]:
        column = column & condition.column()
    return column


def tree_paths(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """Every path from a root to a node in a printed tree model, as a rule with sorted conditions."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            indent, feature, sign, cutoff = found.groups()
            while path and path[-1][0] >= len(indent):
                path.pop()
            path.append((len(indent), Condition(names[int(feature)], sign == ">", float(cutoff))))
            rules.add(tuple(sorted({condition for _, condition in path})))
        elif "Tree" in line:
            path = []
    return rules


def fit_rule_ensemble(labelled: DataFrame, names: list[str], seed: int = 7) -> RuleEnsemble:
    """Learn rules from rows with the measures ``names`` and ``label`` (1 good, 0 bad).

    All labelled rows are used. With one label only, the score is that label for every text; with none, 0.5.
    """
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble({0.0: -20.0, 1.0: 20.0}.get(next(iter(counts), None), 0.0), [])
    rows = labelled.select("label", *names, array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=seed, featureSubsetStrategy="onethird")
    rules = sorted(tree_paths(forest.fit(rows).toDebugString, names))
    if not rules:
        good = counts[1.0] / sum(counts.values())
        return RuleEnsemble(-math.log(1 / good - 1), [])
    flags = F.array(*[holds(rule).cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60, standardization=False)
    model = lasso.fit(rows.select("label", array_to_vector(flags).alias("features")))
    weighted = [(float(w), rule) for w, rule in zip(model.coefficients.toArray(), rules) if w]
    return RuleEnsemble(float(model.intercept), weighted)


def held_out() -> Column:
    """Documents that never teach the classifier: a fixed fifth by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_FOLDS == 0


def learn_quality(counted: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Fit on the labelled texts outside the held-out fifth; ``counted`` holds their text statistics."""
    found = measures()
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    learning = counted.where(~held_out()).join(known, "doc_id")
    learning = staged(learning.select("label", *[m.alias(n) for n, m in found.items()]), "labelled-measures")
    return fit_rule_ensemble(learning, list(found))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and quality ``score`` (0 to 1) of every row of ``documents`` (``doc_id``, ``text``).

    Only the text is scored; null counts as empty and gets a score like any other text. Repeated rows are scored
    each; an id with several labels teaches with all of them.
    """
    counted = staged(text_statistics(documents, ["doc_id"]), "text-statistics")
    ensemble = learn_quality(counted, labels)
    return counted.select("doc_id", *[m.alias(n) for n, m in measures().items()]).select(
        "doc_id", ensemble.score().alias("score")
    )


def keep_good_documents(documents: DataFrame, labels: DataFrame, least: float = KEEP_SCORE) -> DataFrame:
    """``documents`` without those that score below ``least``, all columns unchanged."""
    ensemble = learn_quality(staged(text_statistics(documents, ["doc_id"]), "text-statistics"), labels)
    others = [name for name in documents.columns if name != "text"]
    renamed = documents.select("text", *[F.col(f"`{name}`").alias(f"kept_{i}") for i, name in enumerate(others)])
    counted = text_statistics(renamed, renamed.columns)
    scored = counted.select(*renamed.columns, *[m.alias(n) for n, m in measures().items()]).where(ensemble.score() >= least)
    back = {name: F.col(f"kept_{i}").alias(name) for i, name in enumerate(others)} | {"text": F.col("text")}
    return scored.select(*[back[name] for name in documents.columns])


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and prediction; a fixed fifth is held out from learning."""
    prepare(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_documents(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    predicted = (F.col("score") >= KEEP_SCORE).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))
