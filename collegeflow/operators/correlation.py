"""Rank correlation of ranking criteria with the world rank, without sorting a year in one task.

Equal values share the mean of their positions. Positions come from counts per distinct value: the
values are 32-bit integers, so their upper and lower halves give at most 65,536 blocks of at most 65,536
values each, and no window is larger than that, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CRITERIA = (
    "quality_of_education", "alumni_employment", "quality_of_faculty", "publications",
    "influence", "citations", "broad_impact", "patents",
)


def _centred_ranks(counts: DataFrame, group: Sequence[str], value: str, columns: Sequence[str]) -> DataFrame:
    """Mean position of the rows with each distinct ``value`` of a group, less the mean of all positions.

    Each of ``columns`` holds counts of rows and is replaced by the positions among the rows it counts.
    """
    counts = counts.withColumn("block", F.shiftright(value, 16))
    whole, upto = Window.partitionBy(*group), Window.partitionBy(*group, "block").orderBy(value)
    blocks = counts.groupBy(*group, "block").agg(*[F.sum(c).alias(c) for c in columns])
    starts = [
        (F.sum(c).over(whole.orderBy("block")) - F.col(c) - F.sum(c).over(whole) / 2).alias(f"{c}_start") for c in columns
    ]
    inside = [(F.sum(c).over(upto) - F.col(c) / 2).alias(c) for c in columns]
    placed = counts.select(*group, "block", value, *inside).join(blocks.select(*group, "block", *starts), [*group, "block"])
    return placed.select(*group, value, *[(F.col(c) + F.col(f"{c}_start")).alias(c) for c in columns])


def criteria_correlation(rankings: DataFrame, criteria: Sequence[str] = CRITERIA) -> DataFrame:
    """Per year and criterion: the rows that have both, and Spearman's coefficient with the world rank.

    Rows get the positions of their world rank, one per criterion, and are then summed up per value of
    a criterion, of which there are few. The coefficient is null when either column has a single distinct value.
    """

    def by_criterion(rows: DataFrame, *more: str) -> DataFrame:
        fields = [[F.lit(c).alias("criterion"), F.col(c).alias("value"), *[F.col(f"{c}_{m}").alias(m) for m in more]] for c in criteria]
        return rows.select("year", F.inline(F.array(*[F.struct(*f) for f in fields]))).where("value is not null")

    used = rankings.where("year is not null and world_rank is not null").select("year", "world_rank", *criteria)
    having = used.groupBy("year", "world_rank").agg(*[F.count(c).alias(f"{c}_position") for c in criteria])
    positions = _centred_ranks(having, ["year"], "world_rank", [f"{c}_position" for c in criteria])
    key = ["year", "criterion", "value"]
    x, y, n = F.col("position"), F.col("value_position"), F.col("n")
    sums = by_criterion(used.join(positions, ["year", "world_rank"]), "position").groupBy(*key).agg(
        F.count("*").alias("n"), F.sum(x).alias("x"), F.sum(x * x).alias("xx")
    )
    values = by_criterion(used).groupBy(*key).agg(F.count("*").alias("value_position"))
    ranked = sums.join(_centred_ranks(values, key[:2], "value", ["value_position"]), key)
    total = ranked.groupBy(*key[:2]).agg(
        F.sum("n").alias("row_count"), F.sum(F.col("x") * y).alias("xy"), F.sum("xx").alias("xx"), F.sum(n * y * y).alias("yy")
    )
    spread = F.sqrt("xx") * F.sqrt("yy")
    return total.select(*key[:2], "row_count", F.when(spread > 0, F.col("xy") / spread).alias("rank_correlation"))
