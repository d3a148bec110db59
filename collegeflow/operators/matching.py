"""Score matching between applicants and colleges.

A college is *recommended* for an applicant when each of its reading, math and writing 25th
percentile SAT bands is at or below the applicant's score in that section, and
*high-probability* when its three 75th percentile bands are. Both are threshold rules; no
probability is estimated.

Matching every applicant against every college would cost applicants x colleges. Instead the
jobs here work on distinct score triples, whose number is bounded by the SAT domain
(200-800 per section) however large the tables grow:

1. colleges are reduced to (reading, math, writing) band triples with a weight, or to the best
   ``k`` colleges of each triple;
2. each reduced college is sent to every distinct reading score of the applicants at or above
   its band (a range join against at most 601 values, broadcast);
3. inside each reading-score group an Arrow-batched pandas function builds a 2-D cumulative
   table over (math, writing) and answers every applicant triple of the group from it;
4. the per-triple answers are joined back to the applicants on their triple.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collegeflow.functions.text import clean_name, normalise_state
from collegeflow.sources.schemas import ADMISSIONS_WORKING_NAMES, SAT_BANDS

# The pandas kernels below run in Python workers, which may not have this package installed;
# shipping them by value keeps the jobs self-contained.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAT_MIN = 200
SAT_MAX = 800
SECTIONS = ("reading", "math", "writing")
APPLICANT_SCORE_COLUMNS = {"reading": "sat_reading_score", "math": "sat_math_score", "writing": "sat_writing_score"}

# The default applicant of the batch job: SAT reading 500, writing 550, math 650.
DEFAULT_APPLICANT = {"sat_reading_score": 500, "sat_writing_score": 550, "sat_math_score": 650}


# --------------------------------------------------------------------------------------------
# Single-applicant lists (the batch datasets ``recommended`` and ``high_probability``)
# --------------------------------------------------------------------------------------------


def _meets(df_prefix: str, scores: Mapping[str, int]):
    return (
        (F.col(f"reading_{df_prefix}_percentile") <= F.lit(int(scores["sat_reading_score"])))
        & (F.col(f"math_{df_prefix}_percentile") <= F.lit(int(scores["sat_math_score"])))
        & (F.col(f"writing_{df_prefix}_percentile") <= F.lit(int(scores["sat_writing_score"])))
    )


def complete_score_bands(admissions: DataFrame) -> DataFrame:
    """``Name`` and the six SAT bands of admissions rows that have all seven values."""
    return admissions.select("Name", *SAT_BANDS).na.drop("any")


def recommended_colleges(sat_bands: DataFrame, scores: Mapping[str, int] = DEFAULT_APPLICANT) -> DataFrame:
    """Colleges whose three 25th percentile bands are at or below the applicant's scores.

    Bounds are inclusive. The result carries ``colleges_recommended = 1`` and is sorted by the
    reading, writing and math 25th bands, each descending.
    """
    return (
        sat_bands.where(_meets("25", scores))
        .select("Name", *SAT_BANDS, F.lit(1).alias("colleges_recommended"))
        .orderBy(
            F.col("reading_25_percentile").desc(),
            F.col("writing_25_percentile").desc(),
            F.col("math_25_percentile").desc(),
        )
    )


def high_probability_colleges(sat_bands: DataFrame, scores: Mapping[str, int] = DEFAULT_APPLICANT) -> DataFrame:
    """Colleges whose three 75th percentile bands are at or below the applicant's scores.

    Taken from all rows, not from the recommended ones: ``colleges_recommended`` says whether
    the 25th bands also qualify (an inverted band can make it 0). Sorted by the reading,
    writing and math 75th bands, each descending.
    """
    return (
        sat_bands.where(_meets("75", scores))
        .select(
            "Name",
            *SAT_BANDS,
            F.when(_meets("25", scores), 1).otherwise(0).alias("colleges_recommended"),
            F.lit(1).alias("high_prob_colleges"),
        )
        .orderBy(
            F.col("reading_75_percentile").desc(),
            F.col("writing_75_percentile").desc(),
            F.col("math_75_percentile").desc(),
        )
    )


# --------------------------------------------------------------------------------------------
# Inputs of the many-applicant jobs
# --------------------------------------------------------------------------------------------


def latest_submissions(applicant_scores: DataFrame) -> DataFrame:
    """Each applicant's most recent submission: greatest ``submitted_at``, then ``submission_id``.

    Exact copies collapse. The row number is planned with a partial per-applicant limit before
    the shuffle, so an applicant with many redeliveries sends one row per task onward.
    """
    w = Window.partitionBy("applicant_id").orderBy(F.col("submitted_at").desc(), F.col("submission_id").desc())
    return applicant_scores.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def merge_submissions(stored: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Upsert arriving submissions into a table of each applicant's latest submission.

    The merge is the same latest-submission rule over stored and arriving rows, so it is
    idempotent (applying a batch twice changes nothing) and insensitive to arrival order.
    """
    rows = arriving if stored is None else stored.unionByName(arriving)
    return latest_submissions(rows)


def scored_applicants(applicant_scores: DataFrame) -> DataFrame:
    """Latest submission per applicant, kept when its three SAT scores lie within 200-800."""
    latest = latest_submissions(applicant_scores)
    ok = None
    for section in SECTIONS:
        c = F.col(APPLICANT_SCORE_COLUMNS[section])
        cond = c.isNotNull() & (c >= SAT_MIN) & (c <= SAT_MAX)
        ok = cond if ok is None else ok & cond
    return latest.where(ok).select(
        "applicant_id",
        "home_state",
        *[F.col(APPLICANT_SCORE_COLUMNS[s]).alias(s) for s in SECTIONS],
    )


def scoreable_colleges(college_admissions: DataFrame) -> DataFrame:
    """One row per unit_id whose name and six SAT bands are present, with ``Name`` cleaned.

    Rows of one unit_id are copies, so keeping any one of them is exact; the de-duplication
    combines map-side.
    """
    renamed = college_admissions.withColumnsRenamed(ADMISSIONS_WORKING_NAMES)
    return (
        renamed.select("unit_id", "Name", *SAT_BANDS)
        .na.drop("any", subset=["Name", *SAT_BANDS])
        .dropDuplicates(["unit_id"])
        .withColumn("Name", clean_name("Name"))
    )


# --------------------------------------------------------------------------------------------
# Per-group kernels (pandas, one reading-score group per call)
# --------------------------------------------------------------------------------------------


def _make_count_kernel(keys: tuple[str, ...]):
    """Kernel: weighted count of points with y <= qy and z <= qz for every query of one group.

    A group is one value of ``keys`` plus one query x; the points sent to it already have
    x at or below that value.
    """

    def kernel(key, points, queries):
        if queries.empty:
            return pd.DataFrame({**{k: [] for k in keys}, "x": [], "y": [], "z": [], "matched": []})
        qy = queries["y"].to_numpy(np.int64)
        qz = queries["z"].to_numpy(np.int64)
        if points.empty:
            matched = np.zeros(len(queries), dtype=np.int64)
        else:
            py = points["y"].to_numpy(np.int64)
            pz = points["z"].to_numpy(np.int64)
            ys = np.unique(np.concatenate([py, qy]))
            zs = np.unique(np.concatenate([pz, qz]))
            grid = np.zeros((len(ys), len(zs)), dtype=np.int64)
            np.add.at(grid, (np.searchsorted(ys, py), np.searchsorted(zs, pz)), points["w"].to_numpy(np.int64))
            grid = grid.cumsum(axis=0).cumsum(axis=1)
            matched = grid[np.searchsorted(ys, qy), np.searchsorted(zs, qz)]
        out = {k: np.full(len(queries), v) for k, v in zip(keys, key[: len(keys)])}
        out.update({"x": np.full(len(queries), key[len(keys)], dtype=np.int64), "y": qy, "z": qz, "matched": matched})
        return pd.DataFrame(out)

    return kernel


def _make_topk_kernel(k: int):
    """Kernel returning, per query, the ``k`` first dominated points in (x desc, z desc, y desc, id asc)."""

    def kernel(key, points, queries):
        empty = pd.DataFrame({"x": [], "y": [], "z": [], "position": [], "point_id": []})
        if queries.empty or points.empty:
            return empty
        px = points["x"].to_numpy(np.int64)
        py = points["y"].to_numpy(np.int64)
        pz = points["z"].to_numpy(np.int64)
        pid = points["point_id"].to_numpy(np.int64)
        # Local order of the points: best first.
        order = np.lexsort((pid, -py, -pz, -px))
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        qx = int(key[0])
        qy = queries["y"].to_numpy(np.int64)
        qz = queries["z"].to_numpy(np.int64)
        ys = np.unique(np.concatenate([py, qy]))
        zs = np.unique(np.concatenate([pz, qz]))
        none = np.iinfo(np.int64).max
        grid = np.full((len(ys), len(zs), k), none, dtype=np.int64)
        # Seed each cell with the k best points that sit exactly in it.
        cell = np.searchsorted(ys, py) * len(zs) + np.searchsorted(zs, pz)
        by_cell = np.lexsort((rank, cell))
        cell_sorted = cell[by_cell]
        first = np.r_[0, np.flatnonzero(np.diff(cell_sorted)) + 1]
        slot = np.arange(len(by_cell)) - np.repeat(first, np.diff(np.r_[first, len(by_cell)]))
        keep = slot < k
        flat = grid.reshape(-1, k)
        flat[cell_sorted[keep], slot[keep]] = rank[by_cell][keep]
        # Cumulative k-smallest along y, then along z.
        for i in range(1, len(ys)):
            grid[i] = np.sort(np.concatenate([grid[i], grid[i - 1]], axis=-1), axis=-1)[:, :k]
        for j in range(1, len(zs)):
            grid[:, j] = np.sort(np.concatenate([grid[:, j], grid[:, j - 1]], axis=-1), axis=-1)[:, :k]
        best = grid[np.searchsorted(ys, qy), np.searchsorted(zs, qz)]
        q_idx, pos = np.nonzero(best != none)
        if len(q_idx) == 0:
            return empty
        return pd.DataFrame(
            {
                "x": np.full(len(q_idx), qx, dtype=np.int64),
                "y": qy[q_idx],
                "z": qz[q_idx],
                "position": pos + 1,
                "point_id": pid[order[best[q_idx, pos]]],
            }
        )

    return kernel


_TOPK_SCHEMA = "x long, y long, z long, position long, point_id long"


def _slices(points: DataFrame, queries: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Send every point to each distinct query x (of the same keys) at or above its own x.

    The query x values are SAT scores, at most one per integer in the score domain (times the
    few key values), so the side that is broadcast has a proven bound of a few hundred rows
    per key value.
    """
    xs = queries.select(*[F.col(k).alias(f"_slice_{k}") for k in keys], F.col("x").alias("slice_x")).distinct()
    cond = F.col("slice_x") >= F.col("x")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_slice_{k}"))
    return points.join(F.broadcast(xs), cond).drop(*[f"_slice_{k}" for k in keys])


def dominated_counts(points: DataFrame, queries: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """For each distinct query (keys, x, y, z): total weight ``w`` of points with the same keys and
    every coordinate at or below the query's.

    ``points`` has the key columns, x, y, z and w; ``queries`` has the key columns, x, y and z.
    Coordinates are integers from a bounded domain (SAT scores), which bounds every
    intermediate result; key columns (such as the band) take a handful of values.
    """
    keys = tuple(keys)
    reduced = points.groupBy(*keys, "x", "y", "z").agg(F.sum("w").alias("w"))
    sliced = (
        _slices(reduced, queries, keys)
        .groupBy(*keys, "slice_x", "y", "z")
        .agg(F.sum("w").alias("w"))
        .withColumnRenamed("slice_x", "x")
    )
    q = queries.select(*keys, "x", "y", "z").distinct()
    schema = ", ".join([f"{k} long" for k in keys] + ["x long", "y long", "z long", "matched long"])
    return (
        sliced.groupBy(*keys, "x")
        .cogroup(q.groupBy(*keys, "x"))
        .applyInPandas(_make_count_kernel(keys), schema)
    )


def dominated_top_k(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each distinct query (x, y, z), the first ``k`` dominated points.

    Order: x descending, z descending, y descending, ``point_id`` ascending. ``points`` has
    x, y, z and a unique long ``point_id``. Each exact triple keeps only its ``k`` lowest ids
    before anything is shuffled further.
    """
    per_triple = Window.partitionBy("x", "y", "z").orderBy("point_id")
    reduced = (
        points.select("x", "y", "z", "point_id")
        .withColumn("_n", F.row_number().over(per_triple))
        .where(F.col("_n") <= k)
        .drop("_n")
    )
    # At one query x, only the best k of each (y, z) can be among the first k of any query.
    per_slice = Window.partitionBy("slice_x", "y", "z").orderBy(F.desc("x"), "point_id")
    sliced = (
        _slices(reduced, queries)
        .withColumn("_n", F.row_number().over(per_slice))
        .where(F.col("_n") <= k)
        .select("slice_x", "x", "y", "z", "point_id")
    )
    q = queries.select("x", "y", "z").distinct()
    return (
        sliced.groupBy("slice_x")
        .cogroup(q.withColumnRenamed("x", "slice_x").groupBy("slice_x"))
        .applyInPandas(_make_topk_kernel(k), _TOPK_SCHEMA)
    )


# --------------------------------------------------------------------------------------------
# Many-applicant jobs
# --------------------------------------------------------------------------------------------


def _college_points(colleges: DataFrame, band: str) -> DataFrame:
    """College band triples as points (x reading, y math, z writing).

    A band above the SAT maximum can never be met, so such colleges are left out; bands keep
    their raw values because they also decide the order of top-k lists.
    """
    r, m, w = (F.col(f"{s}_{band}_percentile") for s in SECTIONS)
    return colleges.where((r <= SAT_MAX) & (m <= SAT_MAX) & (w <= SAT_MAX)).select(
        r.cast("long").alias("x"),
        m.cast("long").alias("y"),
        w.cast("long").alias("z"),
        F.col("unit_id").alias("point_id"),
    )


def _applicant_triples(applicants: DataFrame) -> DataFrame:
    return applicants.select(
        F.col("reading").cast("long").alias("x"),
        F.col("math").cast("long").alias("y"),
        F.col("writing").cast("long").alias("z"),
    )


BANDS = (25, 75)


def _per_band(df: DataFrame) -> DataFrame:
    """Each row once per SAT band (25th and 75th percentile), tagged in ``band``."""
    return df.withColumn("band", F.explode(F.array(*[F.lit(b).cast("long") for b in BANDS])))


def _band_columns(counts: DataFrame, names: dict[int, str]) -> DataFrame:
    """Per (x, y, z): one count column per band."""
    return counts.groupBy("x", "y", "z").agg(
        *[F.max(F.when(F.col("band") == b, F.col("matched"))).alias(name) for b, name in names.items()]
    )


def applicant_match_counts(applicants: DataFrame, colleges: DataFrame) -> DataFrame:
    """Per applicant: number of recommended and of high-probability colleges (zeros included).

    ``applicants`` comes from :func:`scored_applicants`, ``colleges`` from
    :func:`scoreable_colleges`. Both bands are counted in one pass, the band being one more
    grouping key.
    """
    keyed = applicants.select(
        "applicant_id",
        "home_state",
        F.col("reading").cast("long").alias("x"),
        F.col("math").cast("long").alias("y"),
        F.col("writing").cast("long").alias("z"),
    )
    points = None
    for band in BANDS:
        pts = _college_points(colleges, str(band)).select(
            F.lit(band).cast("long").alias("band"), "x", "y", "z", F.lit(1).cast("long").alias("w")
        )
        points = pts if points is None else points.unionByName(pts)
    queries = _per_band(keyed.select("x", "y", "z").distinct())
    counts = _band_columns(
        dominated_counts(points, queries, ("band",)), {25: "recommended_count", 75: "high_probability_count"}
    )
    return keyed.join(counts, ["x", "y", "z"], "left").select(
        "applicant_id",
        "home_state",
        F.coalesce("recommended_count", F.lit(0)).cast("long").alias("recommended_count"),
        F.coalesce("high_probability_count", F.lit(0)).cast("long").alias("high_probability_count"),
    )


def college_demand(applicants: DataFrame, colleges: DataFrame) -> DataFrame:
    """Per college: how many applicants it is recommended to and high-probability for.

    The same dominance count with the roles swapped: applicants are the points and a college
    counts applicants whose scores are at or above its bands (coordinates are negated). A band
    below the SAT minimum is met by every applicant and one above the maximum by none, so
    bands are clamped to 200-801 first.
    """
    triples = applicants.groupBy("reading", "math", "writing").agg(F.count(F.lit(1)).alias("w"))
    points = _per_band(
        triples.select(
            (-F.col("reading")).cast("long").alias("x"),
            (-F.col("math")).cast("long").alias("y"),
            (-F.col("writing")).cast("long").alias("z"),
            "w",
        )
    )
    keyed = None
    for band in BANDS:
        cols = [
            F.least(F.greatest(F.col(f"{s}_{band}_percentile"), F.lit(SAT_MIN)), F.lit(SAT_MAX + 1))
            for s in SECTIONS
        ]
        part = colleges.select(
            "unit_id",
            F.lit(band).cast("long").alias("band"),
            *[(-c).cast("long").alias(a) for c, a in zip(cols, "xyz")],
        )
        keyed = part if keyed is None else keyed.unionByName(part)
    counts = dominated_counts(points, keyed.select("band", "x", "y", "z"), ("band",))
    per_unit = (
        keyed.join(counts, ["band", "x", "y", "z"], "left")
        .groupBy("unit_id")
        .agg(
            *[
                F.coalesce(F.max(F.when(F.col("band") == b, F.col("matched"))), F.lit(0)).cast("long").alias(name)
                for b, name in ((25, "recommended_applicants"), (75, "high_probability_applicants"))
            ]
        )
    )
    return colleges.select("unit_id", "Name").join(per_unit, "unit_id", "left").select(
        "unit_id",
        "Name",
        F.coalesce("recommended_applicants", F.lit(0)).alias("recommended_applicants"),
        F.coalesce("high_probability_applicants", F.lit(0)).alias("high_probability_applicants"),
    )


def applicant_top_colleges(applicants: DataFrame, colleges: DataFrame, band: str = "25", k: int = 10) -> DataFrame:
    """Per applicant, the first ``k`` qualifying colleges by reading, writing, math band (desc), unit_id.

    ``band`` is ``"25"`` for recommended colleges and ``"75"`` for high-probability ones. The
    output has ``applicant_id``, ``position`` (1..k), ``unit_id``, ``Name`` and the three bands.
    """
    pts = _college_points(colleges, band)
    top = dominated_top_k(pts, _applicant_triples(applicants), k)
    keyed = applicants.select(
        "applicant_id",
        F.col("reading").cast("long").alias("x"),
        F.col("math").cast("long").alias("y"),
        F.col("writing").cast("long").alias("z"),
    )
    bands = [f"{s}_{band}_percentile" for s in ("reading", "writing", "math")]
    info = colleges.select(F.col("unit_id").alias("point_id"), "Name", *bands)
    return (
        keyed.join(top.join(info, "point_id"), ["x", "y", "z"])
        .select(
            "applicant_id",
            F.col("position").cast("int").alias("position"),
            F.col("point_id").alias("unit_id"),
            "Name",
            *bands,
        )
    )


def state_match_summary(match_counts: DataFrame) -> DataFrame:
    """Per normalised home state: applicants, mean recommended count, applicants with none."""
    return (
        match_counts.withColumn("home_state", normalise_state("home_state"))
        .groupBy("home_state")
        .agg(
            F.count(F.lit(1)).alias("applicants"),
            F.avg("recommended_count").alias("mean_recommended"),
            F.count_if(F.col("recommended_count") == 0).alias("without_recommendation"),
        )
    )

