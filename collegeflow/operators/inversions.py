"""Rank-order consistency: pairs of rows whose national ranks contradict their world ranks.

Within a (country, year), an inversion is a pair of rows where one has the strictly smaller world
rank but the strictly larger national rank. Both ranks are cut into ranges, and every pair is counted in
one of three places: among the rows of one world range, among those of one national range whose world
ranges differ, or between ranges that differ in both, where only the number of rows matters.
A row is therefore sent to three small groups, however high the ranks go, and no task needs a country's rows at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ("country", "year")
PLACE = (*GROUP, "kind", "part")


def earlier_and_larger(group: np.ndarray, values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each group, the pairs of rows where the earlier one has the larger value.

    ``group`` numbers the groups from 0 and never falls; an entry stands for ``rows`` rows. Two different values
    first differ in one bit, so values are split bit by bit, each time counting ones that precede zeros.
    """
    pairs = np.zeros(group[-1] + 1, np.int64)
    values = np.unique(values, return_inverse=True)[1]
    block = group.astype(np.int64)
    for place in reversed(range(int(values.max()).bit_length())):
        bit = values >> place & 1
        ones = np.cumsum(rows * bit)
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        before = np.repeat(np.append(0, ones)[starts], np.diff(np.append(starts, len(block))))
        np.add.at(pairs, group, (1 - bit) * rows * (ones - before))
        halves = 2 * block + bit
        order = np.argsort(halves, kind="stable")
        values, rows = values[order], rows[order]
        block = np.cumsum(np.diff(halves[order], prepend=halves[order[0]]) != 0)
    return pairs


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The inversions of each group, from rows sorted by group, world rank and national rank."""

    def counted(table: pa.Table, new: np.ndarray) -> pa.RecordBatch:
        pairs = earlier_and_larger(np.cumsum(new) - 1, table["n"].to_numpy(), table["rows"].to_numpy())
        found = table.select(GROUP).take(np.flatnonzero(new)).append_column("inversion_pairs", pa.array(pairs))
        return found.filter(pc.greater(found["inversion_pairs"], 0)).combine_chunks()

    def starts(table: pa.Table) -> np.ndarray:
        new = np.ones(len(table), bool)
        new[1:] = np.any([pc.not_equal(table[c][1:], table[c][:-1]).to_numpy() for c in PLACE], axis=0)
        return new

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if any(held[0][c][0] != batch[c][-1] for c in PLACE):  # a group has ended
            table = pa.Table.from_batches(held).combine_chunks()
            new = starts(table)
            last = int(np.flatnonzero(new)[-1])
            yield from counted(table[:last], new[:last]).to_batches()
            held = table[last:].to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield from counted(table, starts(table)).to_batches()


def _middle(lowest: int | None, highest: int | None) -> int:
    """Half of the bits that the ranks between two ends take."""
    return ((highest or 0) - (lowest or 0)).bit_length() // 2


def rank_ranges(rankings: DataFrame) -> DataFrame:
    """The groups that rows are compared in: ``kind`` and ``part``, with ranks ``w`` and ``n`` and the number of ``rows``."""
    ends = rankings.agg(*[f(c) for c in ("world_rank", "national_rank") for f in (F.min, F.max)]).first()
    cells = rankings.groupBy(*GROUP, F.col("world_rank").alias("w"), F.col("national_rank").alias("n")).agg(F.count("*").alias("rows"))
    ranges = {"w_range": f"shiftright(w, {_middle(*ends[:2])})", "n_range": f"shiftright(n, {_middle(*ends[2:])})"}
    cells = cells.withColumns({name: F.expr(sql) for name, sql in ranges.items()})
    place = lambda kind, part, w, n: cells.select(*GROUP, F.lit(kind).alias("kind"), part.alias("part"), F.col(w).alias("w"), F.col(n).alias("n"), "rows")
    between = place(2, F.lit(0).cast("long"), "w_range", "n_range").groupBy(*PLACE, "w", "n").agg(F.sum("rows").alias("rows"))
    return place(0, F.col("w_range"), "w", "n").union(place(1, F.col("n_range"), "w_range", "n")).union(between)


def national_rank_conflicts(rankings: DataFrame) -> DataFrame:
    """Per (country, year) with at least one inversion: rows used and inversion pairs.

    Only rows with country, year, world rank and national rank present are used; copies count.
    """
    ranks = [F.col(c).cast("long").alias(c) for c in ("world_rank", "national_rank")]  # differences may need more than 32 bits
    used = rankings.select("country", "year", *ranks).na.drop("any")
    placed = rank_ranges(used).repartition(*PLACE).sortWithinPartitions(*PLACE, "w", "n")
    pairs = placed.mapInArrow(_count, "country string, year int, inversion_pairs long")
    totals = pairs.groupBy(*GROUP).agg(F.sum("inversion_pairs").alias("inversion_pairs"))
    return used.groupBy(*GROUP).agg(F.count("*").alias("row_count")).join(totals, list(GROUP))
