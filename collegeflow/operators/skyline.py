"""Rows that no other row beats on several measures at once.

Each task first drops what its own rows beat, which leaves few. The rest is compared with all rows that are
left, in blocks of bounded size that are sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collegeflow.sources.workspace import cut_lineage

#: Rows in one block, and pairs compared in one vectorised step.
BLOCK_ROWS, STEP_PAIRS = 1 << 16, 1 << 22


def unbeaten(points: np.ndarray, rivals: np.ndarray) -> np.ndarray:
    """Which ``points`` no rival beats: smaller or equal everywhere and smaller somewhere."""
    rivals = rivals[np.argsort(rivals.sum(axis=1))]  # strong ones first, as they beat most
    left, start, stretch = np.arange(len(points)), 0, 64
    while start < len(rivals) and len(left):
        some = rivals[start : start + stretch, None]
        beaten = ((some <= points[left]).all(axis=2) & (some < points[left]).any(axis=2)).any(axis=0)
        left, start = left[~beaten], start + stretch
        stretch = max(1, min(2 * stretch, STEP_PAIRS // max(1, len(left))))
    kept = np.zeros(len(points), bool)
    kept[left] = True
    return kept


def undominated(rows: DataFrame, smaller: list[str], greater: list[str]) -> DataFrame:
    """The ``rows`` that no other row beats, with all their columns.

    A row beats another if it is no worse in any measure and better in at least one; ``smaller`` names
    the measures in which less is better, ``greater`` those in which more is. Equal rows stay or go
    together. Rows with a missing measure take no part and are left out.
    """
    measures = [F.col(c).cast("double") for c in smaller] + [-F.col(c).cast("double") for c in greater]
    rows = rows.na.drop("any", subset=[*smaller, *greater]).withColumn("measures", F.array(*measures))
    spots = rows.select("measures").distinct()
    width = len(measures)

    def matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        column = batch.column("measures")
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)

    def drop_beaten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty((0, width))
        for batch in batches:
            points = matrix(batch)
            points = points[unbeaten(points, points)]
            points = points[unbeaten(points, best)]
            best = np.concatenate([best[unbeaten(best, points)], points])
            if len(best) >= BLOCK_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(list(best))], ["measures"])
                best = np.empty((0, width))
        yield pa.RecordBatch.from_arrays([pa.array(list(best), pa.list_(pa.float64()))], ["measures"])

    left = cut_lineage(spots.mapInArrow(drop_beaten, "measures array<double>"))
    blocks = max(1, -(-left.count() // BLOCK_ROWS))
    rest = left
    for block in range(blocks):
        rivals = matrix(left.where(F.pmod(F.xxhash64("measures"), F.lit(blocks)) == block).toArrow())

        def compare(batches: Iterator[pa.RecordBatch], rivals: np.ndarray = rivals) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(unbeaten(matrix(batch), rivals)))

        rest = rest.mapInArrow(compare, "measures array<double>")
    return rows.join(rest, "measures", "left_semi").drop("measures")
