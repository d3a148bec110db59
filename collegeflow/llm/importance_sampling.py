"""Draw the documents most like a target corpus, by importance resampling on hashed n-grams.

Words and word pairs are hashed into a fixed number of buckets. Bucket frequencies over the target
texts and over all texts give two generative models; a document's weight is the ratio of its
probabilities under both. Adding Gumbel noise to the log weight and keeping the highest ``k`` draws
``k`` documents without replacement, in proportion to their weights.

Defined cases: null and empty texts have log weight 0; without target texts all weights are 0; the
noise depends only on ``doc_id`` and seed, so reruns agree, and repeated rows share their fate.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collegeflow.llm.common import materialise, read_table

BUCKETS = 10_000
BINS = 1_000


def ngram_buckets(text: str | None, buckets: int = BUCKETS) -> np.ndarray:
    """Bucket of every word and every pair of neighbouring words."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    word = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)).astype(np.uint64)
    pairs = (word[:-1] * np.uint64(0x9E3779B97F4A7C15) + word[1:] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(20)
    return np.concatenate([word, pairs]) % np.uint64(buckets)


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the ``text`` column: partial counts per task, summed by Spark."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in rows:
            for text in batch.column(0):
                total += np.bincount(ngram_buckets(text.as_py(), buckets).astype(np.int64), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets)
    for row in sums.collect():  # one row per bucket
        total[row["bucket"]] = row["n"]
    return total


def importance_weights(docs: DataFrame, target_ids: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every document; ``target_ids`` names the target documents."""
    # Both sides are dealt by doc_id, however few the targets are, so that the cost grows with the texts alone.
    target = _bucket_counts(docs.join(target_ids.select("doc_id").hint("merge"), "doc_id", "left_semi"), buckets)
    raw = _bucket_counts(docs, buckets)
    ratio = np.log((target + 1) / (target.sum() + buckets)) - np.log((raw + 1) / (raw.sum() + buckets))
    if not target.any():
        ratio[:] = 0

    def weigh(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            weights = [float(ratio[ngram_buckets(t.as_py(), buckets).astype(np.int64)].sum()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64())], ["doc_id", "log_weight"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(weigh, "doc_id long, log_weight double")


def is_in_top(rows: DataFrame, k: int) -> Column:
    """Condition on ``score`` and ``doc_id`` that holds for the ``k`` highest scores, ties by smaller id.

    The k-th score is enclosed by histograms of ``BINS`` bins over ever smaller ranges, until few
    enough rows are left to order; no task sorts all rows.
    """
    low, high, n = rows.agg(F.min("score"), F.max("score"), F.count("*")).first()
    if k >= n:
        return F.lit(True)
    if k <= 0:
        return F.lit(False)
    above, inside = 0, n  # rows over `high`, rows from `low` to `high`
    while inside > BINS and low < high:
        width = (high - low) / BINS
        number = F.least(F.floor((F.lit(high) - F.col("score")) / width), F.lit(BINS - 1))
        bins = rows.where(F.col("score").between(low, high)).groupBy(number.alias("bin"))
        for row in sorted(bins.agg(F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high")).collect()):
            if above + row["n"] >= k:
                break
            above += row["n"]
        if (row["low"], row["high"]) == (low, high):
            break
        low, high, inside = row["low"], row["high"], row["n"]
    order = rows.where(F.col("score").between(low, high)).orderBy(F.desc("score"), "doc_id").limit(k - above)
    last = order.agg(F.min_by(F.struct("score", "doc_id"), F.struct("score", -F.col("doc_id")))).first()[0]
    return (F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & (F.col("doc_id") <= last["doc_id"]))


def resample(docs: DataFrame, target_ids: DataFrame, share: float, seed: int = 42) -> DataFrame:
    """``doc_id``, ``log_weight``, ``score`` and ``kept``: true for the share of documents drawn."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = importance_weights(docs, target_ids).withColumn("score", F.col("log_weight") - F.log(-F.log(uniform)))
    scored = materialise(scored, "importance-weights")
    return scored.withColumn("kept", is_in_top(scored, round(share * scored.count())))


def good_text_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents``, drawn by their likeness to those labelled as good.

    As large a share is kept as is good among the labelled documents.
    """
    labels = read_table(spark, data_dir, "labels").where("quality is not null")
    good = labels.where("quality = 1")
    share = good.count() / max(labels.count(), 1)
    return resample(read_table(spark, data_dir, "documents"), good, share)
