"""Placing applicants at colleges with limited seats.

Every applicant asks for the college they like best among those that would still take them. A college
that is asked by more applicants than it has seats raises its bar to the last one it can seat, and those
below ask elsewhere. Bars only rise, so this ends; then no applicant and college would both rather
switch, and no other such placement is better for any applicant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collegeflow.sources.workspace import stored


def _raised_bars(asked: DataFrame, seats: DataFrame) -> DataFrame:
    """The bar (``bar``, ``last_id``) of every college that more applicants ask than it has seats.

    Applicants are counted per score first, so a popular college is one row for each score; only those with
    the score at which its seats run out are put in order.
    """
    counts = asked.groupBy("unit_id", "score").agg(F.count("*").alias("n"))
    better = Window.partitionBy("unit_id").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("above", F.coalesce(F.sum("n").over(better), F.lit(0)))
    edge = counts.join(seats, "unit_id").where("above <= seats and above + n > seats")
    edge = edge.select("unit_id", "score", (F.col("seats") - F.col("above")).alias("room"))
    order = Window.partitionBy("unit_id").orderBy("applicant_id")
    tied = asked.join(edge, ["unit_id", "score"]).withColumn("place", F.row_number().over(order))
    return tied.groupBy("unit_id", F.col("score").alias("bar")).agg(
        F.max(F.when(F.col("place") <= F.col("room"), F.col("applicant_id"))).alias("last_id")
    )


def place_applicants(applications: DataFrame, seats: DataFrame) -> DataFrame:
    """``applicant_id`` and ``unit_id`` (null if unplaced) of every applicant in ``applications``.

    ``applications``: distinct ``applicant_id`` and ``unit_id``, the applicant's ``score`` and an orderable
    ``preference``, smaller for colleges they prefer. Colleges prefer higher scores, then smaller ids.
    ``seats``: ``unit_id`` and ``seats`` of every college applied to.
    """
    applications, seats = stored(applications, "applications"), stored(seats, "seats")
    bars = None
    while True:
        open_to = applications
        if bars is not None:
            reached = F.col("bar").isNull() | (F.col("score") > F.col("bar"))
            reached |= (F.col("score") == F.col("bar")) & (F.col("applicant_id") <= F.col("last_id"))
            open_to = applications.join(bars, "unit_id", "left").where(reached)
        first = F.min_by(F.struct("unit_id", "score"), "preference").alias("first")
        asked = stored(open_to.groupBy("applicant_id").agg(first).select("applicant_id", "first.*"), "asked")
        raised = _raised_bars(asked, seats).withColumn("rises", F.lit(True))
        if bars is not None:
            before = bars.select("unit_id", F.col("bar").alias("old_bar"), F.col("last_id").alias("old_id"))
            last_id = F.when(F.col("rises"), F.col("last_id")).otherwise(F.col("old_id")).alias("last_id")
            raised = raised.join(before, "unit_id", "full").select("unit_id", F.coalesce("bar", "old_bar").alias("bar"), last_id, "rises")
        bars = stored(raised, "bars")
        if bars.where("rises").isEmpty():
            return applications.select("applicant_id").distinct().join(asked.drop("score"), "applicant_id", "left")
