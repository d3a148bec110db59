"""Lasting changes of an institution's rank, told apart from yearly noise.

A history of ranks is cut into runs so that the ranks of a run lie close to their (geometric) mean while
every further run has a price. The cheapest cut is found exactly, by working backwards from the last
year: the best cut from a year on is its first run and the best cut of the rest. All histories of one
length are worked through together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs closer than this are equal.
TIE = 1e-9


def run_ends(levels: np.ndarray, price: float) -> np.ndarray:
    """For histories of one length (rows), where the run that starts at each place ends in the cheapest cut.

    Of equally cheap cuts, the one with fewer runs counts, then the one whose first shift comes earlier.
    """
    count, n = levels.shape
    levels = levels - levels.mean(axis=1, keepdims=True)
    sums = np.concatenate([np.zeros((count, 1)), np.cumsum(levels, axis=1)], axis=1)
    squares = np.concatenate([np.zeros((count, 1)), np.cumsum(levels**2, axis=1)], axis=1)
    cost, runs, ends = np.zeros((count, n + 1)), np.zeros((count, n + 1), int), np.zeros((count, n), int)
    for start in range(n - 1, -1, -1):
        stops = np.arange(start + 1, n + 1)
        spread = squares[:, stops] - squares[:, [start]] - (sums[:, stops] - sums[:, [start]]) ** 2 / (stops - start)
        total = spread + cost[:, stops] + price * (stops < n)
        tied = total <= total.min(axis=1, keepdims=True) + TIE
        best = np.where(tied, runs[:, stops], n + 1).argmin(axis=1)  # the first of several
        rows = np.arange(count)
        cost[:, start], runs[:, start], ends[:, start] = total[rows, best], runs[rows, stops[best]] + 1, stops[best]
    return ends


def rank_level_shifts(yearly: DataFrame, price: float = 1.0) -> DataFrame:
    """First years of new rank levels: ``institution``, ``year``, ``level_before`` and ``level_after``.

    ``yearly``: one ``world_rank`` per ``institution`` and ``year``. A history is as long as there are
    ranking years. Levels are geometric means; missing years are skipped.
    """
    ranked = yearly.where("world_rank >= 1").groupBy("institution").agg(
        F.sort_array(F.collect_list(F.struct("year", "world_rank"))).alias("history")
    )

    def shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, years, ranks = (column.to_pylist() for column in batch.columns)
            by_length: dict[int, list[int]] = {}
            for i, history in enumerate(years):
                by_length.setdefault(len(history), []).append(i)
            found = []
            for group in by_length.values():
                levels = np.log(np.array([ranks[i] for i in group], float))
                for i, level, ends in zip(group, levels, run_ends(levels, price).tolist()):
                    start, end = 0, ends[0]
                    while end < len(level):
                        after = ends[end]
                        found.append((names[i], years[i][end], np.exp(level[start:end].mean()), np.exp(level[end:after].mean())))
                        start, end = end, after
            columns = list(zip(*found)) or [[]] * 4
            types = (pa.string(), pa.int32(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["institution", "year", "level_before", "level_after"])

    histories = ranked.select("institution", "history.year", "history.world_rank")
    return histories.mapInArrow(shifts, "institution string, year int, level_before double, level_after double")
