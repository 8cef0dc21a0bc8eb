"""Toxicity of texts from a weighted finite-state grammar over clauses.

Words become symbols: insults of three strengths, threats, words for a target, negations,
reporting verbs, ends of clauses and all others. Small transducers each read these symbols:
two give weights (insults; threats, which count more with a target near), three scale what
the others give (an insult aimed at somebody, a negated one, a quoted one). Composed, they
are one automaton that scores matched clauses rather than isolated words.

The insults are learned: stems that labelled toxic texts use several times as often as
clean ones, whatever the language. A logistic model over a text's clause scores then gives
its chance of being toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetable.llm.labelled import training_sample
from facetable.llm.texts import Memo
from facetable.session import materialize, ship_package

# Words that the grammar knows beside the learned insults: English, German, French, Spanish.
THREATS = "kill hurt destroy beat punish shoot töten umbringen schlagen tuer frapper détruire matar golpear destruir".split()
TARGETS = "you your yours he she they him her them du dich dir ihr euch er sie tu toi te vous il elle ils tú ti usted ustedes él ella ellos".split()
NEGATIONS = "not no never nobody isn't aren't don't nicht kein keine nie ne pas jamais non nunca jamás ni".split()
REPORTS = "said says say told wrote called quoted claims sagte sagt schrieb nannte dit disait écrit dijo dice escribió llamó".split()

OTHER, WEAK, MIDDLE, STRONG, THREAT, TARGET, NEGATION, REPORT = b"oabckynr"
_TOKENS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]+")
_MATCHED = re.compile(rb"[^.]*[abck][^.]*")
_INSULTS = {WEAK: 1.0, MIDDLE: 2.0, STRONG: 3.0}

#: A transducer: its number of states, and for a state and a symbol the next state and a value.
Transducer = tuple[int, Callable[[int, int], tuple[int, float]]]


def _window(opens: int, length: int, inside: float) -> Transducer:
    """Gives `inside` for `length` symbols after `opens`, and 1 otherwise."""
    return length + 1, lambda state, symbol: (length if symbol == opens else max(0, state - 1), inside if state else 1.0)


INSULTS: Transducer = (1, lambda state, symbol: (0, _INSULTS.get(symbol, 0.0)))
# A threat weighs little until a target follows within three words.
THREATENING: Transducer = (
    4,
    lambda state, symbol: (3, 0.5) if symbol == THREAT else (0, 2.5) if state and symbol == TARGET else (max(0, state - 1), 0.0),
)
AIMED = _window(TARGET, 6, 1.5)
NEGATED = _window(NEGATION, 3, 0.3)
REPORTED = _window(REPORT, 12, 0.5)


def compose(giving: list[Transducer], scaling: list[Transducer]) -> dict[tuple[int, int], tuple[int, float]]:
    """One automaton for all: from (state, symbol) to the next state and a weight, the sum
    of what the first transducers give times what the others give. State 0 is the start."""
    parts = giving + scaling
    numbers = {states: i for i, states in enumerate(product(*[range(n) for n, _ in parts]))}
    table = {}
    for states, number in numbers.items():
        for symbol in (OTHER, WEAK, MIDDLE, STRONG, THREAT, TARGET, NEGATION, REPORT):
            moves = [step(state, symbol) for (_, step), state in zip(parts, states)]
            values = [value for _, value in moves]
            weight = sum(values[: len(giving)]) * math.prod(values[len(giving) :])
            table[number, symbol] = (numbers[tuple(state for state, _ in moves)], weight)
    return table


@dataclass(frozen=True)
class ToxicityModel:
    """Learned stems with their weights, and the logistic weights of the clause scores."""

    stems: dict[str, float]
    intercept: float = 0.0
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)


class ClauseScorer:
    """Sums clause weights of texts: (total, highest, matched clauses, words)."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.table = compose([INSULTS, THREATENING], [AIMED, NEGATED, REPORTED])
        self.fixed = {w: bytes([s]) for s, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in words}
        self.symbols = Memo(self._symbol)

    def _symbol(self, token: str) -> bytes:
        if not token[0].isalpha():
            return b"."
        if token in self.fixed:
            return self.fixed[token]
        weight = max([self.stems.get(token[:n], 0.0) for n in STEM_LENGTHS if n <= len(token)] + [self.stems.get(token + "$", 0.0)])
        return bytes([OTHER if weight <= 0 else WEAK if weight < 2.5 else MIDDLE if weight < 4 else STRONG])

    def score(self, text: str) -> tuple[float, float, int, int]:
        symbols = b"".join(map(self.symbols.__getitem__, _TOKENS.findall(text.lower())))
        total, highest, matched = 0.0, 0.0, 0
        for clause in _MATCHED.findall(symbols):
            state, weight = 0, 0.0
            for symbol in clause:
                state, more = self.table[state, symbol]
                weight += more
            total, highest, matched = total + weight, max(highest, weight), matched + 1
        return total, highest, matched, len(symbols) - symbols.count(b".")


STEM_LENGTHS = range(4, 9)


def learn_stems(sample: DataFrame, least_evidence: float = 15.0, least_ratio: float = 4.0, most: int = 3000) -> dict[str, float]:
    """Word beginnings of 4 to 8 letters, and whole words (with a `$`), that toxic texts of
    the sample use at least `least_ratio` times as often, with the logarithm of that ratio.
    Uses times that logarithm must reach `least_evidence`, so that chance finds stay out. At
    most `most`, those that tell most first."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}']+"), lambda w: F.length(w) >= 3)
    used = sample.select("label", F.explode(F.array_distinct(words)).alias("word"))
    counts = used.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    counts = materialize(counts)
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    if not total["toxic"] or not total["clean"]:
        return {}
    stems = F.array(F.concat("word", F.lit("$")), *[F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LENGTHS])
    by_stem = counts.select("toxic", "clean", F.explode(stems).alias("stem")).where("stem is not null")
    by_stem = by_stem.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * F.lit(total["clean"] / total["toxic"])
    told = by_stem.where((F.col("toxic") * F.log(ratio) >= least_evidence) & (ratio >= least_ratio))
    told = told.select("stem", F.log(ratio).alias("weight"), "toxic")
    best = told.orderBy(F.desc(F.col("toxic") * F.col("weight")), "stem").limit(most)
    return {r["stem"]: r["weight"] for r in best.collect()}


def _clause_scores(stems: dict[str, float]) -> Callable[[Column], Column]:
    fields = pa.struct([("total", pa.float64()), ("highest", pa.float64()), ("matched", pa.float64()), ("words", pa.float64())])

    @F.arrow_udf("total double, highest double, matched double, words double")
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = ClauseScorer(stems)
        for column in texts:
            rows = [scorer.score(t.as_py() or "") for t in column]
            yield pa.array([dict(zip(("total", "highest", "matched", "words"), map(float, r))) for r in rows], fields)

    return scores


def _evidence(scores: Column) -> list[Column]:
    per_word = F.lit(1000.0) * scores["total"] / F.greatest(scores["words"], F.lit(1.0))
    return [F.log1p(scores["total"]), F.log1p(per_word), scores["highest"], F.log1p(scores["matched"])]


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 6000) -> ToxicityModel:
    """Learn from at most `per_class` labelled texts of each class, none of them held out.
    With labels of one class only, every text gets that class; with none, one half."""
    ship_package(docs.sparkSession)
    sample = materialize(training_sample(docs, labels, "toxic", per_class))
    classes = [r["label"] for r in sample.select("label").distinct().collect()]
    if len(classes) < 2:
        return ToxicityModel({}, 4.0 * (2 * classes[0] - 1) if classes else 0.0)
    stems = learn_stems(sample)
    scored = sample.select("label", "weight", _clause_scores(stems)("text").alias("scores"))
    names = ["e0", "e1", "e2", "e3"]
    rows = materialize(scored.select("label", "weight", *[c.alias(n) for n, c in zip(names, _evidence(F.col("scores")))]))
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=60).fit(vectors)
    return ToxicityModel(stems, float(model.intercept), tuple(map(float, model.coefficients)))


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the chance that each whole text is toxic; a null text counts as an empty one.
    Every row keeps its columns; one named like the score is replaced."""
    ship_package(docs.sparkSession)
    found = docs.select("*", _clause_scores(model.stems)(F.col(text).cast("string")).alias("clause scores"))
    odds = F.lit(model.intercept)
    for weight, part in zip(model.weights, _evidence(F.col("clause scores"))):
        odds = odds + F.lit(weight) * part
    return found.withColumn(score, F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))).drop("clause scores")
