"""Toxicity scores from gradient-boosted trees over dense text features, isotonically calibrated.

A text is described by a few dozen rates: how dense words of an insult lexicon are, how
close they stand to words that address the reader, how much is in capitals or exclamation
marks, and how many words are written with signs in place of letters. Besides a short
general word list, the lexicon holds words and word beginnings that labelled examples show
to be typical of toxic texts in any language. The trees learn from texts described with a
lexicon that other texts gave. There are two sets of trees, each from half of the examples;
the calibration is learned from what each says about the other half.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltstack.llm.columns import add_column, arrays_of
from voltstack.llm.samples import fold, labels_of, one_per_id
from voltstack.llm.storage import written

# General insults, known before any label is seen.
INSULTS = "clown disgusting dumb idiot imbecile loser moron pathetic scum stupid trash worthless".split()
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = set(
    "you your yours yourself du dich dir dein deine euch ihr tu toi te ton vous votre usted tus contigo vosotros".split()
)
NEAR_WORDS = 5
STEM_LETTERS = 4
# Labelled documents read. They bound the lexicon, too.
MAX_LABELLED = 30_000
# A lexicon entry is in at least so many toxic texts, and so many times likelier there.
LEAST_TEXTS, LEAST_RATIO = 3, 10.0

WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[a-z]+[0-9@$*!][a-z0-9@$*!]*[a-z]")
SIGNS = str.maketrans("013457@$!*", "oieastasi ")


def describe(text: str, words: frozenset[str], stems: frozenset[str]) -> list[float]:
    """The feature values of one text."""
    lower = text.lower()
    found = WORD.findall(lower)
    n = len(found) + 1
    known = [i for i, w in enumerate(found) if w in words]
    begun = [i for i, w in enumerate(found) if w[:STEM_LETTERS] in stems]
    listed = [i for i in known if found[i] in GENERAL]
    hits = sorted({*known, *begun})
    near = sum(not SECOND_PERSON.isdisjoint(found[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits)
    disguised = DISGUISED.findall(lower)
    unmasked = sum(w.translate(SIGNS).replace(" ", "") in words for w in disguised)
    raw = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=128)
    letters, signs = raw[65:91].sum() + raw[97:123].sum() + 1, len(text) + 1
    counts = [len(known), len(begun), len(listed), len(hits), near, unmasked]
    rates = [
        len(disguised) / n,
        raw[65:91].sum() / letters,
        raw[33] / signs,
        raw[63] / signs,
        (raw[33:48].sum() + raw[58:65].sum()) / signs,
        len({found[i] for i in hits}) / n,
    ]
    return [*[c / n for c in counts], *[float(np.log1p(c)) for c in counts], *rates]


GENERAL = frozenset(INSULTS)


def with_features(df: DataFrame, lexicon: tuple[frozenset[str], frozenset[str]], text: str, name: str) -> DataFrame:
    """Add the array column ``name`` with the features of each whole text; null counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(lexicon)

    def convert(column: pa.Array) -> pa.Array:
        return arrays_of([np.array(describe(t or "", *shared.value)) for t in column.to_pylist()], pa.float64())

    return add_column(df, text, name, T.ArrayType(T.DoubleType()), convert)


def learn_lexicon(examples: DataFrame) -> tuple[frozenset[str], frozenset[str]]:
    """Words and word beginnings typical of the toxic ones of ``examples`` (``text``, ``label``).

    Every distinct text counts once, however often it is copied.
    """
    texts = examples.groupBy("text").agg(F.max("label").alias("label"))
    totals = texts.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    toxic, clean = totals["toxic"] or 0.0, totals["clean"] or 0.0
    words = texts.select("label", F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")).alias("words"))
    stems = F.array_distinct(
        F.transform(F.filter("words", lambda w: F.length(w) >= STEM_LETTERS), lambda w: F.substring(w, 1, STEM_LETTERS))
    )
    learned = []
    for entries in (F.col("words"), stems):
        counted = words.select("label", F.explode(entries).alias("entry")).where("entry <> ''").groupBy("entry")
        counted = counted.agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
        ratio = (F.col("t") + 0.5) / (toxic + 1) / ((F.col("c") + 0.5) / (clean + 1))
        typical = counted.where((F.col("t") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO))
        learned.append(frozenset(r["entry"] for r in typical.select("entry").collect()))
    return learned[0] | GENERAL, learned[1]


class ToxicityModel:
    """Lexicon, trees and calibration learned from labelled texts."""

    def __init__(self, examples: DataFrame):
        """``examples`` has ``id``, ``text`` and ``label`` (1.0: toxic) and a bounded number of rows."""
        examples = examples.withColumn("part", fold("id"))
        odd = (F.col("part") * 1000 % 2).cast("int") == 1
        halves = [examples.where(odd), examples.where(~odd)]
        described = [
            with_features(half, learn_lexicon(other), "text", "x").drop("text") for half, other in (halves, halves[::-1])
        ]
        features = written(described[0].unionByName(described[1]).coalesce(4), "toxicity-sample")
        features = features.withColumn("x", array_to_vector("x"))
        self.lexicon = learn_lexicon(examples)
        self.share = features.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        parts = [features.where(half) for half in (odd, ~odd)]
        self.fitted = all(part.select("label").distinct().count() == 2 for part in parts)
        if self.fitted:
            boosted = GBTClassifier(featuresCol="x", labelCol="label", maxIter=10, maxDepth=3, stepSize=0.3, seed=7)
            self.trees = [boosted.fit(part) for part in parts]
            judged = self._raw(parts[0], self.trees[1:]).unionByName(self._raw(parts[1], self.trees[:1]))
            isotonic = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="n", predictionCol="calibrated")
            # Equal scores weigh as one row, however many texts have them.
            equal = judged.groupBy("raw").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("n"))
            self.calibration = isotonic.fit(equal)

    @staticmethod
    def _raw(df: DataFrame, models: list) -> DataFrame:
        """Add ``raw``: the mean probability that ``models`` give."""
        total = F.lit(0.0)
        for i, model in enumerate(models):
            model = model.copy().setPredictionCol(f"p{i}").setRawPredictionCol(f"r{i}").setProbabilityCol(f"probability{i}")
            df = model.transform(df)
            total = total + vector_to_array(f"probability{i}")[1]
        return df.withColumn("raw", total / len(models))

    def score(self, df: DataFrame, text: str = "text", name: str = "score") -> DataFrame:
        """Add the column ``name`` with the calibrated probability that each whole text is toxic.

        All rows and other columns are kept. If the examples lack a class, every text gets
        the share of toxic examples.
        """
        if not self.fitted:
            return df.withColumn(name, F.lit(float(self.share)))
        packed = df.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text"))
        described = with_features(packed, self.lexicon, "text", "x").drop("text")
        scored = self.calibration.transform(self._raw(described.withColumn("x", array_to_vector("x")), self.trees))
        kept = [F.col(f"row.`{c}`").alias(c) for c in df.columns if c != name]
        return scored.select(*kept, F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias(name))


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", limit: int = MAX_LABELLED) -> ToxicityModel:
    """Fit a model on at most about ``limit`` labelled documents (``labels``: ``id_column``, ``toxic``), one for each id."""
    known = F.broadcast(labels_of(labels, "toxic", limit, id_column))  # bounded by limit
    texts = documents.select(F.col(f"`{id_column}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    examples = texts.join(known.withColumnRenamed(id_column, "id"), "id")
    return ToxicityModel(written(one_per_id(examples), "labelled-texts"))
