"""Document quality classifier: a sparse ensemble of readable rules.

Shallow decision trees over text statistics are taken apart into their
paths.  Each path is a conjunction of thresholds ("more than 30 % capital
letters and words shorter than 4.2").  A logistic regression with a lasso
penalty keeps the few rules that matter, and the result is one Spark column
expression, so scoring a corpus needs no Python and no model server.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maplens.llm.common import WHITE_SPACE, fold, read_table, training_labels

FOLDS, HELD_OUT = 4, 2
# Documents with a score below this are rejected.
ACCEPT = 0.7
# Labelled documents used to fit; more would not change rules this simple.
TRAINING_ROWS = 40_000


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, as expressions over it.  All are 0 for no text."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    squeezed = F.regexp_replace(text, f"{WHITE_SPACE}+", " ")
    words = F.split(squeezed, " ", -1)
    n_words = F.size(words)
    lines = F.split(text, "\n", -1)
    count = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    return {
        "log_words": F.log1p(n_words.cast("double")),
        "word_length": F.length(text) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "capitals": count(r"\p{Lu}+") / chars,
        "symbols": count(r"[#*$%&|<>]+") / chars,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self, value_of: Callable[[str], Column]) -> Column:
        value = value_of(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleModel:
    """Weighted conjunctive rules over named statistics."""

    statistics: tuple[str, ...]
    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self, statistics: dict[str, Column]) -> Column:
        """Probability of the positive label, from expressions for the statistics."""
        used = {c.statistic for rule, _ in self.rules for c in rule}
        if not used:
            return F.lit(1 / (1 + math.exp(-self.intercept)))

        def probability(row: Column) -> Column:
            total = F.lit(self.intercept)
            for rule, weight in self.rules:
                total = total + F.when(_holds(rule, row.getField), weight).otherwise(0.0)
            return 1 / (1 + F.exp(-total))

        # As elements of an array the statistics are computed once per text, however many
        # rules use them and wherever the optimizer moves the score.
        row = F.struct(*(c.alias(n) for n, c in statistics.items() if n in used))
        return F.transform(F.array(row), probability)[0]


def _holds(rule: Rule, value_of: Callable[[str], Column] = F.col) -> Column:
    return reduce(lambda a, b: a & b, [c.column(value_of) for c in rule])


def tree_rules(description: str, statistics: list[str]) -> list[Rule]:
    """Every path from a root to an inner node or leaf, from Spark's text form of trees."""
    rules: dict[Rule, None] = {}
    path: list[Condition] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line)
        if found is None:
            if line.lstrip().startswith("Tree"):
                path, root = [], len(line) - len(line.lstrip()) + 2
            continue
        indent, feature, sign, value = found.groups()
        depth = len(indent) - root if path else 0
        root = len(indent) if not path else root
        path = path[:depth] + [Condition(statistics[int(feature)], sign == ">", float(value))]
        rules[_simplified(path)] = None
    return list(rules)


def _simplified(path: list[Condition]) -> Rule:
    """One bound for each statistic and side, in a fixed order."""
    bounds: dict[tuple[str, bool], float] = {}
    for c in path:
        key = (c.statistic, c.above)
        tighter = max if c.above else min
        bounds[key] = tighter(bounds.get(key, c.threshold), c.threshold)
    return tuple(Condition(s, above, t) for (s, above), t in sorted(bounds.items()))


def fit_rules(
    labelled: DataFrame, statistics: list[str], label: str, trees: int = 12, depth: int = 3, penalty: float = 0.002
) -> RuleModel:
    """Fit a rule model on rows that have the statistics and a 0/1 label.

    With no rows, or a single label, the model has no rules and always gives
    the smoothed share of positive labels.
    """
    rows = labelled.select(*statistics, F.col(label).cast("double").alias("label")).na.drop().persist()
    try:
        n, positive = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        share = (positive + 1) / (n + 2)
        constant = RuleModel(tuple(statistics), (), math.log(share / (1 - share)))
        if positive in (0, n):
            return constant
        # Both labels weigh the same while growing trees, so that rare junk shapes them too.
        weighted = rows.withColumn("weight", F.when(F.col("label") == 1, n / positive).otherwise(n / (n - positive)))
        vectors = VectorAssembler(inputCols=statistics, outputCol="features").transform(weighted)
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, weightCol="weight", seed=7, featureSubsetStrategy="onethird"
        ).fit(vectors)
        rules = tree_rules(forest.toDebugString, statistics)
        if not rules:
            return constant
        indicators = rows.select("label", F.array(*[_holds(r).cast("double") for r in rules]).alias("held"))
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(
            indicators.select("label", array_to_vector("held").alias("features"))
        )
        weights = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if abs(w) > 1e-6]
        return RuleModel(tuple(statistics), tuple(weights), float(lasso.intercept))
    finally:
        rows.unpersist()


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit on labelled documents outside the held-out fold, at most about ``max_rows``."""
    known = training_labels(labels, "quality", HELD_OUT, FOLDS, max_rows)
    # At most about max_rows small rows, so the texts stay where they are read.
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    statistics = text_statistics(F.col("text"))
    return fit_rules(texts.select("quality", *[c.alias(n) for n, c in statistics.items()]), list(statistics), "quality")


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Add ``quality_score`` (0 to 1) to every row; NULL and empty texts are scored too.

    A column of that name in the input is replaced; all others are kept.
    """
    return docs.withColumn("quality_score", model.score(text_statistics(F.col("text"))))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, with a model fitted on the labelled ones."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, base_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPT).cast("int").alias("predicted"),
    )
