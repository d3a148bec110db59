"""Judge text quality: word statistics with fixed limits, then a calibrated n-gram classifier.

The classifier is a logistic regression on hashed n-grams: single words, word pairs and runs of
three characters. A feature's value is its share among the n-grams of its kind, so long texts weigh
no more than short ones. It learns from a bounded sample of labelled documents; Platt scaling on
documents it has not seen turns its score into a probability, weighted to the classes' true
shares. All texts are then scored whole, in Arrow batches, against a fixed threshold.

Defined cases: null and empty texts have no word and fail; without labelled documents of both
classes only the word statistics decide; labels of unknown documents and null labels are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from collegeflow.llm.common import materialise, read_table
from collegeflow.llm.sample_regression import SampleLogisticRegression

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: Hashed features, and their common factor (it only scales the regularisation).
FEATURE_BITS = 18
SCALE = 30.0
#: Labelled documents of each class that the classifier learns from; as many again calibrate it.
TRAIN_ROWS = 1500
#: Tasks that the bounded sample is read in, at most; the classifier itself is learned in one.
TRAIN_TASKS = 2
MIN_PROBABILITY = 0.5


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated five-word windows."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    windows = list(zip(*(words[i:] for i in range(REPEAT_WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, upto = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + REPEAT_WINDOW - max(i, upto)
                upto = i + REPEAT_WINDOW
    return n, chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def _features(text: str) -> list[np.ndarray]:
    """Hashed n-grams of a text, one array per kind."""
    words = text.lower().encode("utf-8", "surrogatepass").split()
    word = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    char = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    pairs = word[:-1] * np.uint32(0x9E3779B1) + word[1:]
    runs = (char[:-2] * np.uint32(0x85EBCA6B) + char[1:-1]) * np.uint32(0xC2B2AE35) + char[2:]
    spread, shift = np.uint32(0x27D4EB2F), np.uint32(32 - FEATURE_BITS)
    return [(kind * spread) >> shift for kind in (word, pairs, runs)]


@F.udf(VectorUDT())
def _vector(text):
    total = np.zeros(1 << FEATURE_BITS)
    for kind in _features(text or ""):
        if len(kind):
            found, times = np.unique(kind, return_counts=True)
            total[found] += times * (SCALE / len(kind))
    at = np.flatnonzero(total)
    return SparseVector(len(total), at, total[at])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed n-grams; score and probability of good quality."""

    weights: np.ndarray
    intercept: float

    def probability(self, text: str | None) -> float:
        means = [self.weights[kind].mean() for kind in _features(text or "") if len(kind)]
        return float(1 / (1 + np.exp(-np.clip(self.intercept + sum(means), -500, 500))))


def train_quality_model(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> QualityModel | None:
    """Fit and calibrate the classifier on at most ``4 * train_rows`` labelled documents.

    Returns None unless both classes have at least two labelled documents.
    """
    known = labels.where("quality in (0, 1)").join(docs.select("doc_id"), "doc_id", "left_semi")
    known = materialise(known.groupBy("doc_id").agg(F.min("quality").cast("double").alias("label")), "quality-labels")
    total = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if min(total.get(0.0, 0), total.get(1.0, 0)) < 2:
        return None
    picked = None
    for label, n in total.items():
        taken = min(n, 2 * train_rows)
        rows = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(taken)
        # The held-out half of a class weighs as much as all its labelled documents.
        rows = rows.withColumn("held_out", F.monotonically_increasing_id() % 2 == 1).withColumn("weight", F.lit(n / (taken // 2)))
        picked = rows if picked is None else picked.union(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").withColumn("features", _vector("text"))
    sample = materialise(sample.drop("text"), "quality-sample")
    fitted = SampleLogisticRegression(maxIter=60, regParam=1e-5).fit(sample.where("not held_out").coalesce(TRAIN_TASKS))

    @F.udf("double")
    def score(features):
        return float(fitted.weights[features.indices] @ features.values + fitted.intercept)

    scored = sample.where("held_out").coalesce(TRAIN_TASKS).select("label", "weight", score("features").alias("score"))
    # Stored, as every step of the calibration would otherwise send the whole classifier to its tasks again.
    scored = materialise(scored, "quality-scores")
    scores = VectorAssembler(inputCols=["score"], outputCol="features")
    platt = LogisticRegression(weightCol="weight").fit(scores.transform(scored))
    slope = float(platt.coefficients[0])
    weights = (fitted.weights * SCALE * slope).astype(np.float32)
    return QualityModel(weights, slope * fitted.intercept + platt.intercept)


def _judge(texts: list[str | None], model: QualityModel | None, min_probability: float) -> tuple[np.ndarray, ...]:
    """Statistics (texts x 5), base failures, probabilities (NaN without a model) and verdicts."""
    counts = np.array([text_statistics(t) for t in texts], np.int64).reshape(-1, 5)
    failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MOST_REPEATED_PERCENT * counts[:, 0])
    chance = np.array([model.probability(t) if model else np.nan for t in texts], np.float64)
    return counts, failed, chance, ~failed & ~(chance < min_probability)


def judge_quality(docs: DataFrame, labels: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``probability`` (null without a classifier).
    """
    model = train_quality_model(docs, labels)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"]
    kinds = ["long"] * 6 + ["boolean"] * 2 + ["double"]

    def judge(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            counts, failed, chance, kept = _judge(batch.column(1).to_pylist(), model, min_probability)
            columns = [*map(pa.array, counts.T), pa.array(failed), pa.array(kept), pa.array(chance, mask=np.isnan(chance))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(judge, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def drop_low_quality(docs: DataFrame, labels: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """``docs`` without the documents that the rules reject; rows are judged where they are, without a shuffle."""
    model = train_quality_model(docs, labels)

    @F.pandas_udf(BooleanType())
    def is_kept(texts: pd.Series) -> pd.Series:
        return pd.Series(_judge(texts.tolist(), model, min_probability)[3])

    return docs.where(is_kept(F.col("text").cast("string")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on all ``documents``, learned from ``labels``."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
