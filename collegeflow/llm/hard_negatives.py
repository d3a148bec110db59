"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

For every anchor the best rows of its label are its positives; its negatives for a positive are the best
rows of other labels whose score is at most the positive's and not far below it. The score of two rows
is the inner product of their vectors in whole steps of ``1 / scale``, so it is an exact integer.

Anchors are clustered by direction. For a whole cluster, the angle between its centre and a candidate, less
the angle of the cluster's outermost anchor, bounds what any of its anchors can score. Each task
sorts its candidates by this bound once for each cluster. Every anchor of the cluster walks the same list
and stops where the bound proves that no later candidate can enter its result. Bounds only save work: where
vectors point everywhere, as random ones do, anchors walk far, and the results are the same.

Anchors are taken in blocks of bounded size, which are sent to all tasks; candidates are never moved.

Defined cases: rows without id, label or vector and those with a null, NaN or infinite component take no part.
Of rows that repeat an id, the one with the smallest label, then vector, counts. A shorter vector is
filled up with zeros. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collegeflow.llm.common import materialise, read_table

#: Numbers in the vectors of one block of anchors (16 MB), and in those of candidates held by a task at once.
BLOCK_NUMBERS, HELD_NUMBERS = 1 << 21, 1 << 23
#: Anchors in a cluster, on average; at most MOST_CLUSTERS are fitted.
CLUSTER_ANCHORS, MOST_CLUSTERS = 32, 1024
#: The first stretch of a list that is scored; each next one is twice as long.
FIRST_STRETCH = 512


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (whole numbers, all of one length), one row for each id."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(F.col("embedding").cast("array<double>"), finite)
    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    rows = materialise(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    return rows.withColumn("vector", filled)


def _blocks(anchors: DataFrame) -> Iterator[DataFrame]:
    """The anchors with their ``cluster``, in blocks of bounded size that keep clusters together where they fit."""
    count, width = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return
    clusters = min(MOST_CLUSTERS, math.ceil(count / CLUSTER_ANCHORS))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    unit = F.transform("vector", lambda x: F.when(length > 0, x / length).otherwise(0.0))
    points = anchors.withColumn("direction", array_to_vector(unit))
    model = KMeans(k=max(2, clusters), maxIter=5, seed=1, featuresCol="direction", predictionCol="cluster").fit(points)
    placed = materialise(model.transform(points).drop("direction"), "anchors")
    most = max(1, BLOCK_NUMBERS // max(1, width))
    block, room, members = [], most, {}
    for cluster, size in placed.groupBy("cluster").count().orderBy("cluster").collect():  # at most MOST_CLUSTERS rows
        parts = math.ceil(size / most)
        if parts > 1:  # each part has a list of its own
            for part in range(parts):
                yield placed.where((F.col("cluster") == cluster) & (F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part))
            continue
        if size > room:
            yield placed.where(F.col("cluster").isin(block))
            block, room = [], most
        block, room = [*block, cluster], room - size
    if block:
        yield placed.where(F.col("cluster").isin(block))


class Anchors:
    """One block of anchors, sorted by cluster; ``needs`` scores are looked for above a floor for each anchor."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("cluster", "ascending"), ("vec_id", "ascending")])
        self.ids, self.labels, cluster = (rows.column(c).to_numpy() for c in ("vec_id", "label", "cluster"))
        self.vectors = _matrix(rows.column("vector").combine_chunks())
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        cuts = np.flatnonzero(np.concatenate(([True], cluster[1:] != cluster[:-1], [True])))
        self.clusters = [np.arange(i, j) for i, j in zip(cuts[:-1], cuts[1:])]

    def walk(self, candidates: np.ndarray, floors: np.ndarray, visit: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> None:
        """Show every anchor all candidates that may score its floor or more.

        ``visit`` gets anchors, candidates and their scores, and may raise ``floors``.
        """
        lengths = np.linalg.norm(candidates, axis=1)
        for members in self.clusters:
            own = self.vectors[members] / np.maximum(self.lengths[members], 1e-300)[:, None]
            centre = own.sum(axis=0)
            centre /= max(np.linalg.norm(centre), 1e-300)
            widest = np.arccos(np.clip(own @ centre, -1, 1).min())
            angles = np.arccos(np.clip(candidates @ centre / np.maximum(lengths, 1e-300), -1, 1))
            bounds = lengths * np.cos(np.maximum(angles - widest, 0))
            order = np.argsort(-bounds)
            start, stretch = 0, FIRST_STRETCH
            while start < len(order):
                reach = self.lengths[members] * bounds[order[start]]
                members = members[reach * (1 + 1e-9) + 0.5 >= floors[members]]  # scores are whole numbers
                if not len(members):
                    break
                seen = np.sort(order[start : start + stretch])
                visit(members, seen, np.rint(self.vectors[members] @ candidates[seen].T))
                start, stretch = start + stretch, 2 * stretch


class _Best:
    """The ``k`` highest scores of each anchor, ties by candidate; candidates are numbered in the order of their ids."""

    def __init__(self, anchors: int, k: int) -> None:
        self.scores, self.candidates, self.k = np.full((anchors, k), -np.inf), np.zeros((anchors, k), np.int64), k

    def add(self, anchors: np.ndarray, candidates: np.ndarray, scores: np.ndarray) -> None:
        anchors, scores = anchors[(better := (scores >= self.scores[anchors, -1:]).any(axis=1))], scores[better]
        first = np.argsort(-scores, axis=1, kind="stable")[:, : self.k]
        scores = np.hstack([self.scores[anchors], np.take_along_axis(scores, first, 1)])
        found = np.hstack([self.candidates[anchors], candidates[first]])
        first = np.lexsort((found, -scores), axis=1)[:, : self.k]
        self.scores[anchors], self.candidates[anchors] = (np.take_along_axis(x, first, 1) for x in (scores, found))

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        anchors, place = np.nonzero(self.scores > -np.inf)
        return anchors, self.candidates[anchors, place], self.scores[anchors, place].astype(np.int64)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of a bounded number of candidates at a time, in the order of their ids."""
    held, size = [], 0

    def candidates() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(held).sort_by("vec_id")
        return table.column("vec_id").to_numpy(), table.column("label").to_numpy(), _matrix(table.column("vector").combine_chunks())

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += len(batch.column("vector").flatten())
        if size >= HELD_NUMBERS:
            yield candidates()
            held, size = [], 0
    if held:
        yield candidates()


def _first(rows: DataFrame, keys: list[str], candidate: str, n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), candidate)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _positives(rows: DataFrame, anchors: Anchors, n: int) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``score``: the best ``n`` other rows of each anchor's label."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, vectors in _held(batches):
            best, floors = _Best(len(anchors.ids), n), np.full(len(anchors.ids), -np.inf)

            def visit(at: np.ndarray, seen: np.ndarray, scores: np.ndarray) -> None:
                other = (labels[seen] != anchors.labels[at, None]) | (ids[seen] == anchors.ids[at, None])
                best.add(at, seen, np.where(other, -np.inf, scores))
                floors[at] = best.scores[at, -1]

            anchors.walk(vectors, floors, visit)
            at, found, scores = best.found()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchors.ids[at], ids[found], scores)], ["anchor_id", "positive_id", "score"])

    found = rows.mapInArrow(search, "anchor_id long, positive_id long, score long")
    return _first(found, ["anchor_id"], "positive_id", n).select("anchor_id", "positive_id", "score", "rank")


def _negatives(rows: DataFrame, anchors: Anchors, positives: np.ndarray, n: int, low: int, high: int) -> DataFrame:
    """For each anchor and ``place`` of a positive, the best ``n`` rows of other labels within the positive's window.

    ``positives``: the scores of each anchor's positives, NaN where it has fewer.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, most = low * positives, high * positives
        open_window = least <= most
        for ids, labels, vectors in _held(batches):
            best = [_Best(len(anchors.ids), n) for _ in range(positives.shape[1])]
            floors = np.where(open_window, least / 100, np.inf).min(axis=1, initial=np.inf)

            def visit(at: np.ndarray, seen: np.ndarray, scores: np.ndarray) -> None:
                other = labels[seen] != anchors.labels[at, None]
                for place, kept in enumerate(best):
                    within = other & (100 * scores >= least[at, place, None]) & (100 * scores <= most[at, place, None])
                    kept.add(at, seen, np.where(within, scores, -np.inf))
                needed = np.stack([np.maximum(kept.scores[at, -1], least[at, place] / 100) for place, kept in enumerate(best)])
                floors[at] = np.where(open_window[at].T, needed, np.inf).min(axis=0)

            anchors.walk(vectors, floors, visit)
            for place, kept in enumerate(best):
                at, found, scores = kept.found()
                columns = (anchors.ids[at], np.full(len(at), place + 1, np.int32), ids[found], scores)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor_id", "place", "negative_id", "score"])

    found = rows.mapInArrow(search, "anchor_id long, place int, negative_id long, score long")
    return _first(found, ["anchor_id", "place"], "negative_id", n)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256
) -> DataFrame:
    """Hard negatives of all ``vectors`` (``vec_id``, ``embedding``, ``label``) that ``is_anchor`` selects by ``vec_id``.

    For each of an anchor's best ``positives`` rows of its label: the best ``negatives`` rows of other labels
    that score between ``low`` and ``high`` percent of it. Ties go to the smaller id.
    """
    rows = usable_vectors(vectors, scale)
    results = []
    for block in _blocks(rows.where(is_anchor)):
        block = Anchors(block.toArrow())
        best = materialise(_positives(rows, block, positives), "positives")
        scores, found = np.full((len(block.ids), positives), np.nan), best.toArrow()  # a few numbers for each anchor of the block
        order = np.argsort(block.ids)
        at = order[np.searchsorted(block.ids, found.column("anchor_id").to_numpy(), sorter=order)]
        scores[at, found.column("rank").to_numpy() - 1] = found.column("score").to_numpy()
        worst = _negatives(rows, block, scores, negatives, low, high)
        best = best.select("anchor_id", F.col("rank").alias("place"), "positive_id", F.col("score").alias("positive_score"))
        results.append(materialise(worst.join(best, ["anchor_id", "place"]), "hard-negatives"))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")]
    if not results:
        schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return vectors.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, [r.select(*columns) for r in results])


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth row of ``embeddings``; every seventh row counts under the next of ten labels."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", label.alias("label"))
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
