"""Document quality by co-training: a text view and a metadata view teach each other.

One classifier sees only the text, the other only what is recorded about the page
(language, source, length). Both start from the same labelled documents. In each round,
each view labels the unlabelled documents it is sure about, and the other view learns
from those labels as well. A view counts as sure from the probability on at which it was
right nearly always on labelled documents kept aside; a view that never gets there
teaches nothing. At the end the views are calibrated and combined on the same documents.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltstack.llm.columns import add_column, arrays_of
from voltstack.llm.samples import fold, labels_of, one_per_id, sampled
from voltstack.llm.storage import written

MAX_LABELLED, MAX_UNLABELLED = 20_000, 20_000
ROUNDS = 2
SURE_PRECISION = 0.98
HASHED_METADATA = 256
VIEWS = ("text_view", "page_view")


def describe(text: str) -> list[float]:
    """Rates that tell prose from noise: signs, capitals, repeats, tables, word shapes."""
    words = text.split()
    n, size = len(words) + 5, len(text) + 20
    raw = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    upper, lower = int(raw[65:91].sum()), int(raw[97:123].sum())
    odd_signs = int(raw[33] + raw[35:39].sum() + raw[42:44].sum() + raw[60:63].sum() + raw[64] + raw[91:97].sum() + raw[123:127].sum())
    lines = text.split("\n")
    capitals = max(0, upper - sum(w[0].isupper() for w in words))
    return [
        odd_signs / size,
        min(1.0, 5 * odd_signs / size),
        capitals / (upper + lower + 20),
        sum(map(eq, words, words[1:])) / n,
        (len(words) - len(set(words))) / n if len(words) < 50 else 1 - len(set(words)) / n,
        int(raw[124]) / n,
        int(raw[48:58].sum()) / size,
        (len(lines) - len(set(lines))) / (len(lines) + 5),
        sum(w.isalpha() for w in words) / n,
        (len(text) - len(words)) / n / 10,
        float(np.log1p(len(words))) / 10,
    ]


def _text_view(df: DataFrame, text: str) -> DataFrame:
    def convert(column: pa.Array) -> pa.Array:
        return arrays_of([np.array(describe(t or "")) for t in column.to_pylist()], pa.float64())

    described = add_column(df, text, "text_view", T.ArrayType(T.DoubleType()), convert, keep_source=False)
    return described.withColumn("text_view", array_to_vector("text_view"))


def _metadata_view(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(inputCols=["lang", "source", "length", "n"], outputCol="page_view", numFeatures=HASHED_METADATA)
    return hasher.transform(df).drop("lang", "source", "length", "n")


def _columns(docs: DataFrame, id_column: str, text: str, lang: str, source: str, n_chars: str) -> list[Column]:
    """What the views see; nulls count as a value of their own."""
    length = F.log1p(F.greatest(F.coalesce(F.col(n_chars).cast("double"), F.lit(0.0)), F.lit(0.0)))
    return [
        F.col(id_column).alias("id"),
        F.col(text).alias("text"),
        F.coalesce(F.col(lang).cast("string"), F.lit("?")).alias("lang"),
        F.coalesce(F.col(source).cast("string"), F.lit("?")).alias("source"),
        F.floor(length).cast("string").alias("length"),
        (length / 10).alias("n"),
    ]


def _good(model: LogisticRegressionModel, df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the probability of good quality that one view gives."""
    scored = model.copy().setPredictionCol("_p").setRawPredictionCol("_r").setProbabilityCol("_q").transform(df)
    return scored.withColumn(name, vector_to_array("_q")[1]).drop("_p", "_r", "_q")


def _sure(kept_aside: DataFrame, probability: str) -> tuple[float, float]:
    """Bounds ``(bad up to, good from)`` beyond which a view was right nearly always."""
    rows = np.array(kept_aside.select(probability, "label").collect(), float).reshape(-1, 2)
    bounds = []
    for wanted, p in ((0.0, 1 - rows[:, 0]), (1.0, rows[:, 0])):
        order = np.argsort(-p, kind="stable")
        precision = np.cumsum(rows[order, 1] == wanted) / np.arange(1, len(rows) + 1)
        right = np.flatnonzero((precision >= SURE_PRECISION) & (np.arange(len(rows)) >= 20))
        bounds.append(p[order][right[-1]] if len(right) else 2.0)
    return 1 - bounds[0], bounds[1]


class QualityModel:
    """Two co-trained views and the model that combines them."""

    def __init__(self, sample: DataFrame):
        """``sample`` has the columns of :func:`_columns` and ``label`` (1.0 good, 0.0 bad, null unknown)."""
        sample = written(_metadata_view(_text_view(sample, "text")).coalesce(4), "quality-sample")
        sample = sample.withColumn("aside", fold("id") >= 0.7)
        aside, train = sample.where("aside AND label IS NOT NULL"), sample.where("NOT aside OR label IS NULL")
        known = sample.agg(F.coalesce(F.avg("label"), F.lit(1.0)).alias("share")).first()
        self.share = known["share"]
        self.fitted = all(part.where("label IS NOT NULL").select("label").distinct().count() == 2 for part in (aside, train))
        if not self.fitted:
            return
        self.models = {view: self._learn(view, train.withColumn("y", F.col("label"))) for view in VIEWS}
        for _ in range(ROUNDS):
            judged, told = self._says(aside), self._says(train)
            taught = {}
            for view, other in (VIEWS, VIEWS[::-1]):
                bad, good = _sure(judged, f"{other}_says")
                said = F.when(F.col(f"{other}_says") <= bad, 0.0).when(F.col(f"{other}_says") >= good, 1.0)
                taught[view] = self._learn(view, told.withColumn("y", F.coalesce("label", said)))
            self.models = taught
        combined = LogisticRegression(featuresCol="both", labelCol="label", regParam=1e-3, maxIter=50)
        self.combination = combined.fit(self._both(aside))

    @staticmethod
    def _learn(view: str, rows: DataFrame) -> LogisticRegressionModel:
        learner = LogisticRegression(featuresCol=view, labelCol="y", regParam=1e-4, maxIter=30)
        return learner.fit(rows.where("y IS NOT NULL"))

    def _says(self, df: DataFrame) -> DataFrame:
        for view, model in self.models.items():
            df = _good(model, df, f"{view}_says")
        return df

    def _both(self, df: DataFrame) -> DataFrame:
        df = self._says(df)
        odds = [F.log((F.col(f"{v}_says") + 1e-4) / (1 - F.col(f"{v}_says") + 1e-4)) for v in self.models]
        return df.withColumn("both", array_to_vector(F.array(*odds)))

    def score(
        self, df: DataFrame, name: str = "quality", text: str = "text", lang: str = "lang", source: str = "source", n_chars: str = "n_chars"
    ) -> DataFrame:
        """Add the column ``name``: the probability that each document is of good quality.

        All rows and other columns are kept. Null and empty texts are scored like any other.
        If the examples lack a class, every document gets the share of good examples.
        """
        if not self.fitted:
            return df.withColumn(name, F.lit(float(self.share)))
        packed = df.select(F.struct("*").alias("row"), *_columns(df, text, text, lang, source, n_chars)[1:])
        scored = _good(self.combination, self._both(_metadata_view(_text_view(packed, "text"))), "good")
        return scored.select(*[F.col(f"row.`{c}`").alias(c) for c in df.columns if c != name], F.col("good").alias(name))


def train(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang",
    source: str = "source", n_chars: str = "n_chars", labelled: int = MAX_LABELLED, unlabelled: int = MAX_UNLABELLED,
) -> QualityModel:
    """Co-train on at most about ``labelled`` documents of ``labels`` (``id_column``, ``quality``)
    and ``unlabelled`` other documents, one for each id."""
    known = labels_of(labels, "quality", labelled, id_column)
    others = sampled(documents.select(id_column).distinct(), unlabelled, id_column).select(id_column, F.lit(None).cast("double").alias("label"))
    picked = known.unionByName(others).groupBy(id_column).agg(F.max("label").alias("label"))
    seen = documents.select(*_columns(documents, id_column, text, lang, source, n_chars))
    sample = seen.join(F.broadcast(picked.withColumnRenamed(id_column, "id")), "id")  # bounded by the two limits
    return QualityModel(written(one_per_id(sample), "quality-documents"))
