"""A quality classifier made of sparse rules.

Small trees are grown on statistics of labelled texts.  Every path from a root becomes a rule, a
conjunction of comparisons; a logistic regression with lasso penalty weighs the rules and drops
most of them.  What remains is compiled into one Spark column over the statistics, which scores
documents without any model at hand.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edittally.llm.text_statistics import STATISTICS, text_statistics
from edittally.session import Scratch, share_library

@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule is a tuple of ``(statistic, is_above, threshold)``."""

    intercept: float
    rules: tuple[tuple[float, tuple[tuple[str, bool, float], ...]], ...]

    def score(self, statistics: Column) -> Column:
        """The probability of label 1, as a column over a struct of statistics."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total += F.when(_holds(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def fit_quality_rules(docs: DataFrame, labels: DataFrame, trees: int = 24, depth: int = 3, penalty: float = 2e-4) -> RuleModel:
    """Learn rules for ``labels.label`` (0 or 1) from the texts of ``docs`` with the same ``doc_id``.

    Rows without a label, text row or doc_id teach nothing.  With labels of one kind only, the
    score is that label; without any, it is 0.5.  The fit is seeded and covers all labelled rows.
    """
    share_library(docs.sparkSession)
    measured = docs.select("doc_id", text_statistics("text").alias("s"))
    rows = measured.join(labels.select("doc_id", F.col("label").cast("double")).where("label in (0, 1)"), "doc_id")
    rows = Scratch(docs.sparkSession, "quality").save("rows", rows.select("s", "label"))
    rate = rows.agg(F.avg("label")).first()[0]
    if rate is None or rate in (0.0, 1.0):
        return RuleModel({None: 0.0, 0.0: -20.0, 1.0: 20.0}[rate], ())
    values = array_to_vector(F.array(*(F.col(f"s.{name}") for name in STATISTICS)))
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, maxBins=64, subsamplingRate=0.7, seed=1)
    rules = tree_rules(forest.fit(rows.select(values.alias("features"), "label")).toDebugString)
    flags = array_to_vector(F.array(*(_holds(rule, F.col("s")).cast("double") for rule in rules)))
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60)
    fitted = lasso.fit(rows.select(flags.alias("features"), "label"))
    weights = zip(fitted.coefficients.toArray().tolist(), rules)
    return RuleModel(fitted.intercept, tuple((w, rule) for w, rule in weights if w))


def tree_rules(trees: str) -> list[tuple[tuple[str, bool, float], ...]]:
    """The distinct paths from a root to every node below it, from the printed form of the trees."""
    rules, path = {}, []
    for line in trees.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            level = len(found[1])
            path = [(at, step) for at, step in path if at < level]
            path.append((level, (STATISTICS[int(found[2])], found[3] == ">", float(found[4]))))
            rules[tuple(step for _, step in path)] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def _holds(rule: tuple[tuple[str, bool, float], ...], statistics: Column) -> Column:
    steps = [statistics[name] > limit if above else statistics[name] <= limit for name, above, limit in rule]
    return reduce(Column.__and__, steps)
