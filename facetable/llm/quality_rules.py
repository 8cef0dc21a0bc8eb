"""Text quality by a sparse ensemble of rules over text statistics.

Small trees are grown on a labelled sample; every path from a root becomes a rule, a
conjunction of comparisons of statistics. A lasso logistic regression keeps the few rules
that matter, and the result is compiled into one column expression, so that scoring a
corpus is a single pass of generated code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetable.session import materialize

Condition = tuple[str, str, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, all 0 for a null or empty one."""
    t = F.coalesce(text.cast("string"), F.lit(""))
    n = F.length(t)
    words = F.filter(F.split(t, r"[ \n]"), lambda w: w != "")
    lines = F.filter(F.split(t, "\n"), lambda w: w != "")
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0)).cast("double")
    without = lambda chars: n - F.length(F.translate(t, chars, ""))
    return {
        "characters": n.cast("double"),
        "characters_per_word": share(n, F.size(words)),
        "distinct_words": share(F.size(F.array_distinct(words)), F.size(words)),
        "distinct_lines": share(F.size(F.array_distinct(lines)), F.size(lines)),
        "words_per_line": share(F.size(words), F.size(lines)),
        "capitals": share(n - F.length(F.regexp_replace(t, r"\p{Lu}+", "")), n),
        "digits": share(without("0123456789"), n),
        "sentence_ends": share(without(".!?"), F.size(words)),
        "symbols": share(without("#$%&*|<>{}[]=_^~\\/@+"), n),
    }


@dataclass(frozen=True)
class RuleModel:
    """`intercept` plus the weight of every rule that holds is the log-odds of label 1."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, statistics: dict[str, Column]) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def holds(rule: tuple[Condition, ...], statistics: dict[str, Column]) -> Column:
    """Whether all comparisons of a rule are true."""
    tests = [statistics[n] <= F.lit(x) if op == "<=" else statistics[n] > F.lit(x) for n, op, x in rule]
    return reduce(lambda a, b: a & b, tests)


def tree_paths(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """The rules of a forest's printed form: each path from a root to any node below it."""
    rules: set[tuple[Condition, ...]] = set()
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        if found := re.search(r"(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line):
            path = [p for p in path if p[0] < depth]
            path.append((depth, (names[int(found[1])], found[2], float(found[3]))))
            rules.add(tuple(sorted(c for _, c in path)))
        elif "Tree" in line:
            path = []
    return rules


def fit_rules(sample: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> RuleModel:
    """Fit on rows of (text, label, weight). With one class or no rows the score is
    constant: the share of label 1, or one half."""
    names = list(text_statistics(F.col("text")))
    rows = materialize(sample.select("label", "weight", *[c.alias(n) for n, c in text_statistics(F.col("text")).items()]))
    classes = rows.groupBy("label").count().count()
    if classes < 2:
        label = rows.agg(F.avg("label")).first()[0]
        return RuleModel(0.0 if label is None else 4.0 * (2 * label - 1), ())
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, weightCol="weight", featureSubsetStrategy="onethird", seed=seed)
    rules = sorted(tree_paths(forest.fit(vectors).toDebugString, names))
    known = {n: F.col(n) for n in names}
    held = F.array(*[holds(r, known).cast("double") for r in rules])
    from pyspark.ml.functions import array_to_vector

    tested = rows.select("label", "weight", array_to_vector(held).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, weightCol="weight", standardization=False, maxIter=60)
    model = lasso.fit(tested)
    kept = [(rule, float(w)) for rule, w in zip(rules, model.coefficients) if abs(w) > 1e-6]
    return RuleModel(float(model.intercept), tuple(kept))
