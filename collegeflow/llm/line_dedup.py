"""Delete later copies of repeated runs of lines.

A document is the sequence of its lines' ids (hashes; lines without a word are left out). A run of
lines counts if it has at least ``min_words`` words. A line is deleted if it lies in such a run that
occurs earlier as well: in a document with a smaller ``doc_id``, or further up in the same one.

Shorter lines also repeat by chance, the more so the fewer words they have. Their later copies are
deleted only if the line is in many distinct documents: at least ``min_docs``, and at least a share of
all documents that is ``common_share`` for one word and halves with every further word. A short run of
several lines needs no look of its own, as each of its lines is in at least as many documents.

Prefix doubling names all runs of 1, 2, 4, ... lines, each from the names of its two halves; a run of
any length is then named by the two doubled runs that cover it from both ends. It suffices to look
at the shortest runs that count, one from each line down and one up to each line: every
longer repeated run is made up of them, so their overlapping later copies, merged, are exactly the
maximal repeated runs. Only names and positions are shuffled, and only the earliest place of each
name is aggregated.

Defined cases: a null text stays null, an empty one empty; rows that repeat a ``doc_id`` with the
same text are treated alike; extra columns are kept. Texts without ``doc_id`` are neither earlier
nor later than others: they keep all lines, and nobody loses one to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from collegeflow.llm.common import materialise, read_table, reserves

MIN_WORDS = 10
#: Distinct documents that hold a short line before it counts as boilerplate: a number, and a share for one word.
MIN_DOCS = 10
COMMON_SHARE = 0.005


def line_runs(text: str | None, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, first and last line of the shortest runs with ``min_words`` words, lines numbered from 0."""
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    words = np.fromiter((len(line.split()) for line in lines), np.int64, len(lines))
    at = np.flatnonzero(words)
    n, upto = len(at), np.concatenate(([0], np.cumsum(words[at])))
    first = np.arange(n)
    down = np.searchsorted(upto, upto[:-1] + min_words) - 1  # last line of the run that starts here
    up = np.searchsorted(upto, upto[1:] - min_words, "right") - 1  # first line of the run that ends here
    start, end = np.concatenate((first[down < n], up[up >= 0])), np.concatenate((down[down < n], first[up >= 0]))
    if not len(start):
        return np.zeros(0, np.int64), start, end
    names = [np.fromiter((xxhash.xxh64_intdigest(lines[i]) for i in at), np.uint64, n)]
    level = np.frexp((end - start + 1).astype(float))[1] - 1
    for j in range(level.max()):
        half = names[-1]
        names.append(_pair(half[: -(1 << j)], half[1 << j :]))
    name = np.zeros(len(start), np.uint64)
    for j, of_length in enumerate(names):
        own = level == j
        name[own] = _pair(of_length[start[own]], of_length[end[own] + 1 - (1 << j)]) + (end - start)[own].astype(np.uint64)
    runs = np.unique(np.stack([name.view(np.int64), at[start], at[end]]), axis=1)
    return runs[0], runs[1], runs[2]


def short_lines(text: str | None, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, number and words of the lines with fewer than ``min_words`` words."""
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    words = np.fromiter((len(line.split()) for line in lines), np.int64, len(lines))
    at = np.flatnonzero((words > 0) & (words < min_words))
    names = np.fromiter((xxhash.xxh64_intdigest(lines[i]) for i in at), np.uint64, len(at))
    return names.view(np.int64), at, words[at]


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A name for each ordered pair of names."""
    mixed = a * np.uint64(0x9E3779B97F4A7C15) ^ (b + np.uint64(0x165667B19E3779F9)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def repeated_lines(
    docs: DataFrame, min_words: int = MIN_WORDS, min_docs: int = MIN_DOCS, common_share: float = COMMON_SHARE
) -> DataFrame:
    """``doc_id`` and ``later`` (array of ``first``, ``last``: the runs that are later copies)."""

    def runs(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = []
            for text in batch.column(1).to_pylist():
                name, first, last = line_runs(text, min_words)
                short, at, words = short_lines(text, min_words)
                columns = (name, short), (first, at), (last, at), (np.zeros(len(name), np.int64), words)
                found.append([np.concatenate(c) for c in columns])
            ids = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            columns = [np.concatenate([f[i] for f in found] or [np.zeros(0)]).astype(np.int64) for i in range(4)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0]), batch.column(0).take(pa.array(ids)), *map(pa.array, columns[1:])],
                ["name", "doc_id", "first", "last", "short_words"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where("doc_id is not null")  # a text without id is neither earlier nor later than others
    places = materialise(texts.mapInArrow(runs, "name long, doc_id long, first long, last long, short_words long"), "line-runs")
    earliest = places.where("short_words = 0").groupBy("name").agg(
        F.min(F.struct("doc_id", "first")).alias("earliest"), F.max(F.struct("doc_id", "first")).alias("latest")
    )
    repeated = earliest.where("earliest < latest").select("name", "earliest")
    # One row per line and document first: the documents are counted exactly, and no task gathers a common line.
    once = places.where("short_words > 0").groupBy("name", "short_words", "doc_id").agg(F.min("first").alias("first"))
    common = once.groupBy("name", "short_words").agg(F.min(F.struct("doc_id", "first")).alias("earliest"), F.count("*").alias("n_docs"))
    share = F.lit(common_share * docs.select("doc_id").distinct().count()) / F.pow(F.lit(2.0), F.col("short_words") - 1)
    repeated = repeated.union(common.where(F.col("n_docs") >= F.greatest(F.lit(float(min_docs)), share)).select("name", "earliest"))
    later = places.join(repeated, "name").where(F.struct("doc_id", "first") > F.col("earliest"))
    return later.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("later"))


LEFT = StructType([StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_removed", LongType())])


@F.pandas_udf(LEFT)
def _without(texts: pd.Series, later: pd.Series) -> pd.DataFrame:
    out = []
    for text, runs in zip(texts, later):
        if text is None:
            out.append((None, 0, 0))
            continue
        lines = text.split("\n")
        change = np.zeros(len(lines) + 1, np.int64)
        for run in runs if runs is not None else ():
            change[run["first"]] += 1
            change[run["last"] + 1] -= 1
        inside = np.cumsum(change[:-1]) > 0
        gone = [bool(i and line.strip(" \t\v\f\r")) for i, line in zip(inside, lines)]
        out.append(("\n".join(line for line, g in zip(lines, gone) if not g), len(lines), sum(gone)))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_removed"])


@reserves("_doc_id", "_later", "_new")
def dedup_lines(
    docs: DataFrame, min_words: int = MIN_WORDS, min_docs: int = MIN_DOCS, common_share: float = COMMON_SHARE
) -> DataFrame:
    """``docs`` with later copies of repeated runs of lines, and of common short lines, cut from ``text``.

    Adds ``n_lines`` and ``n_removed``; input columns of these names are replaced. With a ``common_share``
    of 0, ``min_docs`` alone decides on short lines, whatever the size of the corpus.
    """
    docs = docs.drop("n_lines", "n_removed")
    later = repeated_lines(docs, min_words, min_docs, common_share).select(F.col("doc_id").alias("_doc_id"), F.col("later").alias("_later"))
    joined = docs.join(later.hint("shuffle_hash"), F.col("doc_id") == F.col("_doc_id"), "left")
    joined = joined.withColumn("_new", _without("text", "_later"))
    kept = [F.col("_new.text").alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return joined.select(*kept, "_new.n_lines", "_new.n_removed")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without later copies of repeated lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs)
