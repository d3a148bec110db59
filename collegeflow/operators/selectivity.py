"""How hard colleges are to get into, from applicants whom one college admitted and another rejected.

Each such pair of decisions says that the rejecting college is the stricter one. The chance that college b is
stricter than college a is modelled as ``1 / (1 + exp(s_a - s_b))``. The numbers ``s`` are found by the L-BFGS
method. They and the method's other vectors are columns of a table with a row for each college; only
products of these vectors are collected, so the number of colleges isn't bounded by one machine's memory.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collegeflow.sources.workspace import stored

#: Earlier steps that the next one is derived from.
HISTORY = 4
MAX_STEPS = 1000
#: The search ends when no college's slope exceeds this, plus what rounding adds with each comparison.
TOLERANCE = 1e-8
ROUNDING = 1e-13


def comparisons(decisions: DataFrame) -> DataFrame:
    """``stricter`` and ``milder`` college and the number ``n`` of applicants whom only the milder one admitted.

    ``decisions``: ``applicant_id``, ``unit_id`` and ``admitted`` (1 or 0); one admission outweighs rejections by
    the same college, and repeated rows change nothing.
    """
    decided = decisions.where("admitted in (0, 1)").groupBy("applicant_id", "unit_id").agg(F.max("admitted").alias("admitted"))
    rejected = decided.where("admitted = 0").select("applicant_id", F.col("unit_id").alias("stricter"))
    admitted = decided.where("admitted = 1").select("applicant_id", F.col("unit_id").alias("milder"))
    return rejected.join(admitted, "applicant_id").groupBy("stricter", "milder").agg(F.count("*").alias("n"))


def _slopes(sides: DataFrame, colleges: DataFrame) -> DataFrame:
    """``unit_id`` and the ``slope`` of the comparisons' part at the numbers ``s`` of ``colleges``."""
    own = colleges.select("unit_id", "s").hint("shuffle_hash")
    other = colleges.select(F.col("unit_id").alias("other"), F.col("s").alias("other_s")).hint("shuffle_hash")
    expected = F.col("n") / (1 + F.exp(F.col("other_s") - F.col("s")))
    return sides.join(other, "other").join(own, "unit_id").groupBy("unit_id").agg(F.sum(expected - F.col("won")).alias("slope"))


def _vectors(kept: int) -> list[Column]:
    """The last steps, the changes of the gradient over them, and the gradient."""
    return [F.col(name)[i] for name in ("steps", "changes") for i in range(kept)] + [F.col("gradient")]


def _products(state: DataFrame, kept: int) -> tuple[np.ndarray, bool]:
    """Inner products of all ``_vectors``, and whether the search is over."""
    vectors = _vectors(kept)
    at = [(i, j) for i in range(len(vectors)) for j in range(i + 1)]
    excess = F.abs(F.col("gradient") * F.col("scale")) - ROUNDING * F.col("comparisons")
    *sums, largest = state.agg(*(F.sum(vectors[i] * vectors[j]) for i, j in at), F.max(excess)).first()
    products = np.zeros((len(vectors), len(vectors)))
    for (i, j), value in zip(at, sums):
        products[i, j] = products[j, i] = value or 0.0
    return products, largest is None or largest <= TOLERANCE


def _direction(products: np.ndarray, kept: int) -> np.ndarray:
    """The next step as a weighted sum of the ``_vectors``: the two loops of L-BFGS, newest step first."""
    weights, back = np.zeros(2 * kept + 1), np.zeros(kept)
    weights[-1] = 1.0
    for i in range(kept):
        back[i] = products[i] @ weights / products[i, kept + i]
        weights[kept + i] -= back[i]
    if kept:
        weights *= products[0, kept] / products[kept, kept]
    for i in reversed(range(kept)):
        weights[i] += back[i] - products[kept + i] @ weights / products[i, kept + i]
    return -weights


def college_selectivity(decisions: DataFrame) -> DataFrame:
    """Per college with a comparison: how many it took part in, in how many it was ``stricter``, and ``selectivity = exp(s)``.

    The numbers ``s`` make the comparisons most likely, less half the sum of their squares, which keeps
    colleges with few comparisons near ``s = 0`` and makes the choice unique.
    """
    pairs = stored(comparisons(decisions), "college-comparisons")
    sides = pairs.select(F.col("stricter").alias("unit_id"), F.col("milder").alias("other"), "n", F.col("n").alias("won"))
    sides = sides.union(pairs.select("milder", "stricter", "n", F.lit(0).cast("long"))).repartition("other").persist()
    colleges = sides.groupBy("unit_id").agg(F.sum("n").alias("comparisons"), F.sum("won").alias("stricter"))
    # The search runs over s * scale, in which all colleges' curvatures are alike.
    none = F.array().cast("array<double>")
    state = colleges.withColumns({"scale": F.sqrt(1 + F.col("comparisons") / 4), "s": F.lit(0.0), "steps": none, "changes": none})
    state = stored(state.withColumn("gradient", (F.col("comparisons") / 2 - F.col("stricter")) / F.col("scale")), "college-selectivity")
    kept, length = 0, 1.0
    products, done = _products(state, kept)
    for _ in range(MAX_STEPS):
        if done:
            break
        weights = _direction(products, kept)
        slope = products[-1] @ weights
        step = sum((F.lit(float(w * length)) * v for w, v in zip(weights, _vectors(kept))), F.lit(0.0))
        moved = state.withColumn("step", step).withColumn("s", F.col("s") + F.col("step") / F.col("scale"))
        moved = moved.join(_slopes(sides, moved).hint("shuffle_hash"), "unit_id").withColumn("now", (F.col("slope") + F.col("s")) / F.col("scale"))
        latest = lambda new, old: F.slice(F.concat(F.array(new), old), 1, HISTORY)
        moved = moved.select(
            *("unit_id", "comparisons", "stricter", "scale", "s"),
            latest(F.col("step"), "steps").alias("steps"),
            latest(F.col("now") - F.col("gradient"), "changes").alias("changes"),
            F.col("now").alias("gradient"),
        )
        moved = stored(moved, "college-selectivity")
        more = min(kept + 1, HISTORY)
        found, done = _products(moved, more)
        ahead = found[0, -1] / length
        if not done and ahead > -0.8 * slope:  # the step went too far past the lowest point of its line
            length *= slope / (slope - ahead)
            continue
        state, products, kept, length = moved, found, more, 1.0
    sides.unpersist()
    return state.select("unit_id", "comparisons", "stricter", F.exp("s").alias("selectivity"))
