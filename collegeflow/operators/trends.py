"""Admissions operators: ranking joins, state totals, yearly stacking and name matching.

Admissions rows carry working column names (see
:data:`collegeflow.sources.schemas.ADMISSIONS_WORKING_NAMES`) and a cleaned ``Name``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collegeflow.functions.text import clean_name
from collegeflow.sources.schemas import ADMISSIONS_WORKING_NAMES

ADMISSIONS_FIGURES = ("Name", "Applicants_total", "Admissions_total", "Enrolled_total", "State_abbreviation")
RANKING_FIGURES = ("institution", "year", "world_rank", "national_rank", "country")


def prepare_admissions(college_admissions: DataFrame) -> DataFrame:
    """Rename raw admissions columns to working names and clean ``Name``; rows are kept as they are."""
    return college_admissions.withColumnsRenamed(ADMISSIONS_WORKING_NAMES).withColumn("Name", clean_name("Name"))


def prepare_colleges(college_data: DataFrame) -> DataFrame:
    """Distinct (Name, Apps, Accept) rows of the 2016 college file; the name is used raw."""
    return college_data.select(
        F.col("college_name").alias("Name"), F.col("apps").alias("Apps"), F.col("accept").alias("Accept")
    ).distinct()


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0 or null."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(d != 0, n / d)


def admissions_with_ranking(admissions: DataFrame, latest: DataFrame) -> DataFrame:
    """Full outer join of admissions figures with latest rankings on ``Name = institution``.

    Both name columns are kept; unmatched rows of either side appear once with the other side
    null, and repeated names multiply rows. The join is written as an inner join plus the
    unmatched rows of each side (two anti joins) because adaptive execution can split a
    skewed name across tasks in those joins but not in a full outer join; a name frequent on
    both sides (such as names that clean to the empty string) would otherwise produce all of
    its pairs in one task. ``latest`` is read by all three joins, so callers should pass a
    materialised table. Rows with a null ``Name`` can never match and skip the joins.
    """
    adm = admissions.select(*ADMISSIONS_FIGURES)
    rnk = latest.select(*RANKING_FIGURES)
    named = adm.where(F.col("Name").isNotNull())
    on = named["Name"] == rnk["institution"]
    null_ranking = [F.lit(None).cast(rnk.schema[c].dataType).alias(c) for c in RANKING_FIGURES]
    null_admissions = [F.lit(None).cast(adm.schema[c].dataType).alias(c) for c in ADMISSIONS_FIGURES]
    matched = named.join(rnk, on, "inner").select(*ADMISSIONS_FIGURES, *RANKING_FIGURES)
    admissions_only = named.join(rnk, on, "left_anti").select(*ADMISSIONS_FIGURES, *null_ranking)
    ranking_only = rnk.join(named, rnk["institution"] == named["Name"], "left_anti").select(
        *null_admissions, *RANKING_FIGURES
    )
    unnamed = adm.where(F.col("Name").isNull()).select(*ADMISSIONS_FIGURES, *null_ranking)
    return matched.unionByName(admissions_only).unionByName(ranking_only).unionByName(unnamed)


def state_totals(admissions: DataFrame) -> DataFrame:
    """Applicants and admissions summed per state; null states form one row, each sum skips nulls."""
    return admissions.groupBy(F.col("State_abbreviation").alias("state_abbreviation")).agg(
        F.sum("Applicants_total").alias("total_applicants"), F.sum("Admissions_total").alias("total_admissions")
    )


def state_totals_by_year(
    admissions: DataFrame, colleges: DataFrame, admissions_year: int = 2015, colleges_year: int = 2016
) -> DataFrame:
    """Applicants and admissions per (state, year), stacking two snapshots.

    The admissions snapshot contributes every row. The college snapshot has no state, so it
    takes one from distinct (Name, state) admissions pairs by exact name; a name found in two
    states counts in both. Stacked rows with a null name, count or state are dropped before
    summing.
    """
    first = admissions.select(
        "Name",
        F.col("Applicants_total").alias("applicants"),
        F.col("Admissions_total").alias("admissions"),
        F.col("State_abbreviation").alias("state_abbreviation"),
        F.lit(admissions_year).alias("year"),
    )
    states = admissions.select("Name", F.col("State_abbreviation").alias("state_abbreviation")).distinct()
    second = colleges.join(states, "Name").select(
        "Name",
        F.col("Apps").alias("applicants"),
        F.col("Accept").alias("admissions"),
        "state_abbreviation",
        F.lit(colleges_year).alias("year"),
    )
    return (
        first.unionByName(second)
        .na.drop("any", subset=["Name", "applicants", "admissions", "state_abbreviation"])
        .groupBy("state_abbreviation", "year")
        .agg(F.sum("applicants").alias("total_applicants"), F.sum("admissions").alias("total_admissions"))
    )


def year_over_year_state_change(yearly: DataFrame, first_year: int = 2015, second_year: int = 2016) -> DataFrame:
    """Side-by-side totals of two years per state with their change (null when a side is absent)."""

    def pick(col: str, year: int) -> Column:
        return F.max(F.when(F.col("year") == year, F.col(col)))

    wide = yearly.groupBy("state_abbreviation").agg(
        pick("total_applicants", first_year).alias(f"applicants_{first_year}"),
        pick("total_applicants", second_year).alias(f"applicants_{second_year}"),
        pick("total_admissions", first_year).alias(f"admissions_{first_year}"),
        pick("total_admissions", second_year).alias(f"admissions_{second_year}"),
    )
    return wide.where(
        F.col(f"applicants_{first_year}").isNotNull() | F.col(f"applicants_{second_year}").isNotNull()
    ).select(
        "*",
        (F.col(f"applicants_{second_year}") - F.col(f"applicants_{first_year}")).alias("applicants_change"),
        (F.col(f"admissions_{second_year}") - F.col(f"admissions_{first_year}")).alias("admissions_change"),
    )


def rate_by_state(college_admissions: DataFrame, numerator: str, denominator: str, names: Sequence[str]) -> DataFrame:
    """Per state (exact text, null is a group): sums of two counts over rows reporting both, and their ratio."""
    num_name, den_name, rate_name = names
    return (
        college_admissions.where(F.col(numerator).isNotNull() & F.col(denominator).isNotNull())
        .groupBy("state_abbreviation")
        .agg(F.sum(denominator).alias(den_name), F.sum(numerator).alias(num_name))
        .withColumn(rate_name, safe_ratio(num_name, den_name))
    )


def acceptance_rate_by_state(college_admissions: DataFrame) -> DataFrame:
    """Admissions over applicants per state, from rows reporting both; rates above 1 are kept."""
    return rate_by_state(
        college_admissions,
        "admissions_total",
        "applicants_total",
        ("total_admissions", "total_applicants", "acceptance_rate"),
    ).select("state_abbreviation", "total_applicants", "total_admissions", "acceptance_rate")


def yield_by_state(college_admissions: DataFrame) -> DataFrame:
    """Enrolled over admitted per state, from rows reporting both."""
    return rate_by_state(
        college_admissions,
        "enrolled_total",
        "admissions_total",
        ("total_enrolled", "total_admissions", "yield_rate"),
    ).select("state_abbreviation", "total_admissions", "total_enrolled", "yield_rate")


def ranking_match_summary(admissions: DataFrame, latest: DataFrame) -> DataFrame:
    """Row counts of the full outer join of admissions with latest rankings: matched and one-sided rows.

    The rows of a name on both sides are counted and multiplied; the matched pairs are never formed.
    """
    colleges = admissions.groupBy("Name").agg(F.count("*").alias("a"))
    ranked = latest.groupBy("institution").agg(F.count("*").alias("r"))
    names = colleges.join(ranked, colleges["Name"] == ranked["institution"], "full")
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
    counts = names.agg(
        total(F.col("a") * F.col("r")).alias("matched"),
        total(F.when(F.col("r").isNull(), F.col("a"))).alias("admissions_only"),
        total(F.when(F.col("a").isNull(), F.col("r"))).alias("ranking_only"),
    )
    return counts.select(
        F.expr(
            "stack(3, 'matched', matched, 'admissions_only', admissions_only, 'ranking_only', ranking_only)"
            " as (match_kind, row_count)"
        )
    )


def colleges_without_state(college_data: DataFrame, admissions: DataFrame) -> DataFrame:
    """2016 college names equal to no cleaned admissions name, so they get no state.

    ``matches_after_cleaning`` says whether cleaning the college name would have matched.
    """
    names = admissions.select(F.col("Name").alias("adm_name")).where(F.col("adm_name").isNotNull()).distinct()
    colleges = college_data.select(F.col("college_name").alias("Name")).where(F.col("Name").isNotNull()).distinct()
    unmatched = colleges.join(names, colleges["Name"] == names["adm_name"], "left_anti")
    hits = names.select(F.col("adm_name").alias("cleaned"), F.lit(True).alias("hit"))
    return (
        unmatched.withColumn("cleaned", clean_name("Name"))
        .join(hits, "cleaned", "left")
        .select("Name", F.coalesce("hit", F.lit(False)).alias("matches_after_cleaning"))
    )


def names_in_several_states(admissions: DataFrame, min_states: int = 2) -> DataFrame:
    """Cleaned admissions names reported in ``min_states`` or more states, with the sorted states.

    Distinct (name, state) pairs are formed first, so each name's list is bounded by the
    number of states.
    """
    pairs = (
        admissions.select("Name", F.col("State_abbreviation").alias("state"))
        .where(F.col("Name").isNotNull() & F.col("state").isNotNull())
        .distinct()
    )
    return (
        pairs.groupBy("Name")
        .agg(F.count(F.lit(1)).alias("state_count"), F.array_sort(F.collect_list("state")).alias("states"))
        .where(F.col("state_count") >= min_states)
    )


def latest_rank_per_institution(latest: DataFrame) -> DataFrame:
    """One row per institution of the latest ranking: its best world rank and its latest year."""
    return latest.groupBy("institution").agg(
        F.min("world_rank").alias("best_world_rank"), F.max("year").alias("rank_year")
    )


def state_rank_presence(admissions: DataFrame, latest: DataFrame) -> DataFrame:
    """Per state: distinct named admissions colleges, how many hold a latest ranking, and the best rank.

    A state whose colleges all lack a name has zero colleges.
    """
    colleges = (
        admissions.select(F.col("State_abbreviation").alias("state_abbreviation"), "Name")
        .where(F.col("state_abbreviation").isNotNull())
        .distinct()
    )
    ranks = latest_rank_per_institution(latest)
    return (
        colleges.join(ranks, colleges["Name"] == ranks["institution"], "left")
        .groupBy("state_abbreviation")
        .agg(
            F.count("Name").alias("colleges"),
            F.count("institution").alias("ranked_colleges"),
            F.min("best_world_rank").alias("best_world_rank"),
        )
    )


def institution_profile(admissions: DataFrame, latest: DataFrame, colleges: DataFrame) -> DataFrame:
    """One wide row per unit_id: 2015 figures, acceptance rate, latest world rank, 2016 figures."""
    units = admissions.dropDuplicates(["unit_id"]).select(
        "unit_id",
        "Name",
        F.col("State_abbreviation").alias("state"),
        F.col("Applicants_total").alias("applicants"),
        F.col("Admissions_total").alias("admissions"),
    )
    ranks = latest_rank_per_institution(latest)
    figures_2016 = colleges.groupBy("Name").agg(
        F.sum("Apps").alias("apps_2016"), F.sum("Accept").alias("accept_2016")
    )
    return (
        units.join(ranks, units["Name"] == ranks["institution"], "left")
        .join(figures_2016.withColumnRenamed("Name", "college"), F.col("Name") == F.col("college"), "left")
        .select(
            "unit_id",
            "Name",
            "state",
            "applicants",
            "admissions",
            safe_ratio("admissions", "applicants").alias("acceptance_rate"),
            "best_world_rank",
            "rank_year",
            "apps_2016",
            "accept_2016",
        )
    )


def acceptance_rate_by_rank_band(admissions: DataFrame, latest: DataFrame, band_width: int = 100) -> DataFrame:
    """Acceptance rates per band of ``band_width`` latest world ranks, over all matching pairs.

    Every pair of an admissions row and a latest row with the same name counts. Both sides are
    reduced per name first (rows and sums per name; rows per name and band), so the join
    multiplies group sizes instead of materialising the pairs.
    """
    adm = (
        admissions.where(
            F.col("Name").isNotNull() & F.col("Applicants_total").isNotNull() & F.col("Admissions_total").isNotNull()
        )
        .groupBy("Name")
        .agg(
            F.count(F.lit(1)).alias("adm_rows"),
            F.sum("Applicants_total").alias("applicants"),
            F.sum("Admissions_total").alias("admissions"),
        )
    )
    rnk = (
        latest.where(F.col("world_rank").isNotNull())
        .select(
            "institution",
            (F.floor((F.col("world_rank") - 1) / band_width) + 1).cast("int").alias("rank_band"),
        )
        .groupBy("institution", "rank_band")
        .agg(F.count(F.lit(1)).alias("rank_rows"))
    )
    return (
        adm.join(rnk, adm["Name"] == rnk["institution"])
        .groupBy("rank_band")
        .agg(
            F.sum(F.col("adm_rows") * F.col("rank_rows")).alias("pairs"),
            F.sum(F.col("applicants") * F.col("rank_rows")).alias("total_applicants"),
            F.sum(F.col("admissions") * F.col("rank_rows")).alias("total_admissions"),
        )
        .withColumn("acceptance_rate", safe_ratio("total_admissions", "total_applicants"))
    )


__all__ = [
    "acceptance_rate_by_rank_band",
    "acceptance_rate_by_state",
    "admissions_with_ranking",
    "colleges_without_state",
    "institution_profile",
    "names_in_several_states",
    "prepare_admissions",
    "prepare_colleges",
    "ranking_match_summary",
    "safe_ratio",
    "state_rank_presence",
    "state_totals",
    "state_totals_by_year",
    "year_over_year_state_change",
    "yield_by_state",
]


def acceptance_rate_change(yearly: DataFrame, first_year: int = 2015, second_year: int = 2016) -> DataFrame:
    """Per state: acceptance rate (admissions over applicants) of two years from the yearly totals,
    and the change; a rate is null when the year is absent or has no applicants."""

    def rate(year: int) -> Column:
        return F.max(F.when(F.col("year") == year, safe_ratio("total_admissions", "total_applicants")))

    return (
        yearly.groupBy("state_abbreviation")
        .agg(
            rate(first_year).alias(f"acceptance_rate_{first_year}"),
            rate(second_year).alias(f"acceptance_rate_{second_year}"),
        )
        .withColumn(
            "rate_change", F.col(f"acceptance_rate_{second_year}") - F.col(f"acceptance_rate_{first_year}")
        )
    )
