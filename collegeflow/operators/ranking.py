"""World-ranking operators: latest ranking per institution, rank history, top-N lists, movers.

Institutions are identified by their cleaned name (see :func:`collegeflow.functions.clean_name`),
so names that differ only by punctuation or accents are one institution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collegeflow.functions.text import clean_name

LATEST_COLUMNS = ("institution", "year", "world_rank", "national_rank", "country")


def clean_institutions(rankings: DataFrame) -> DataFrame:
    """Replace ``institution`` by its cleaned form; every other column is unchanged."""
    return rankings.withColumn("institution", clean_name("institution"))


def latest_year_per_institution(rankings: DataFrame) -> DataFrame:
    """The greatest non-null year of each cleaned institution; null institutions form one row.

    Years are first reduced per raw name, so the cleaning expression runs once per distinct
    raw name rather than once per ranking row; both aggregations combine map-side.
    """
    per_raw = rankings.groupBy("institution").agg(F.max("year").alias("year"))
    return (
        per_raw.select(clean_name("institution").alias("institution"), "year")
        .groupBy("institution")
        .agg(F.max("year").alias("year"))
    )


def latest_ranking(rankings: DataFrame, columns: Sequence[str] = LATEST_COLUMNS) -> DataFrame:
    """Every ranking row from its institution's own latest ranked year.

    Rows with a null institution or null year never qualify. All rows of the latest year are
    kept, tied revisions and exact copies included.

    Plan: the latest year is found per raw name, the distinct raw names are cleaned and
    reduced to the latest year of their cleaned name, and the (raw name, year) pairs that
    reach it select the ranking rows with a left-semi join. Only distinct names and the
    selected rows pay for name cleaning, the aggregations combine map-side, and adaptive
    execution broadcasts the pairs when they are small or splits a skewed name otherwise.
    """
    named = rankings.where(F.col("institution").isNotNull() & F.col("year").isNotNull())
    per_raw = named.groupBy("institution").agg(F.max("year").alias("year")).withColumn(
        "clean", clean_name("institution")
    )
    per_clean = per_raw.groupBy(F.col("clean").alias("cleaned")).agg(F.max("year").alias("latest"))
    # A null-safe key keeps the optimizer from inferring a not-null filter on the cleaned name
    # and pushing that per-row cleaning into the scan; cleaned names are never null here.
    pairs = per_raw.join(
        per_clean, per_raw["clean"].eqNullSafe(per_clean["cleaned"]) & (per_raw["year"] == per_clean["latest"])
    ).select("institution", "year")
    return (
        named.join(pairs, ["institution", "year"], "left_semi")
        .withColumn("institution", clean_name("institution"))
        .select(*columns)
    )


def rank_history_pivot(
    rankings: DataFrame, years: Sequence[int] | None = None, max_rank: int | None = None
) -> DataFrame:
    """One row per cleaned institution and one column per ranking year (ascending).

    Each cell is the smallest non-null world rank of that institution in that year, or null.
    Rows with a null institution form one more row; rows with a null year only give their
    institution a row. With ``max_rank``, only rows with a non-null institution and year and a
    world rank at or below it are used. Passing ``years`` avoids the extra job that discovers
    the distinct years. The pivot runs on raw names first, so only distinct raw names are
    cleaned before the per-year minima are combined per cleaned name.
    """
    rows = rankings.select("institution", "year", "world_rank")
    if max_rank is not None:
        rows = rows.where(
            F.col("institution").isNotNull() & F.col("year").isNotNull() & (F.col("world_rank") <= F.lit(max_rank))
        )
    if years is None:
        years = [
            r[0] for r in rows.where(F.col("year").isNotNull()).select("year").distinct().orderBy("year").collect()
        ]
    cols = [str(y) for y in sorted(int(y) for y in years)]
    if not cols:
        # No ranking year at all: one row per cleaned institution and no year columns.
        return rows.select(clean_name("institution").alias("institution")).distinct()
    per_raw = rows.groupBy("institution").pivot("year", [int(c) for c in cols]).agg(F.min("world_rank"))
    return (
        per_raw.withColumn("institution", clean_name("institution"))
        .groupBy("institution")
        .agg(*[F.min(F.col(f"`{c}`")).alias(c) for c in cols])
    )


def _latest_order() -> list[Column]:
    return [
        F.col("world_rank").asc_nulls_first(),
        F.col("year").desc_nulls_last(),
        F.col("institution").asc_nulls_first(),
        F.col("national_rank").asc_nulls_first(),
        F.col("country").asc_nulls_first(),
    ]


def top_n_ranked(latest: DataFrame, n: int, position: str = "new_world_ranking") -> DataFrame:
    """The first ``n`` latest-ranking rows, numbered 1..n in ``position``.

    Order: world rank ascending with nulls first, year descending, then institution, national
    rank and country ascending with nulls first. Ranks of different years compete in one list
    and ties at the cut are not extended. Sorting and limiting first plans a distributed
    top-k (each task keeps its own best ``n``), so only ``n`` rows per task reach the final
    merge; the numbering then runs over those ``n`` rows alone.
    """
    top = latest.orderBy(*_latest_order()).limit(n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*_latest_order())))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int, position: str = "position"
) -> DataFrame:
    """The first ``n`` rows of every group in ``order``, numbered from 1 in ``position``.

    Spark plans ``row_number() <= n`` with a partial group limit before the shuffle, so each
    task sends at most ``n`` rows per group onward and a dominant group stays cheap.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= F.lit(n))


def top_n_per_country(rankings: DataFrame, n: int = 10) -> DataFrame:
    """Each country's ``n`` best latest-ranking rows by world rank."""
    latest = latest_ranking(rankings).where(F.col("country").isNotNull() & F.col("world_rank").isNotNull())
    order = [
        F.col("world_rank").asc(),
        F.col("year").desc(),
        F.col("institution").asc_nulls_first(),
        F.col("national_rank").asc_nulls_first(),
    ]
    return top_n_per_group(latest, ["country"], order, n).select(
        "country", "position", "institution", "year", "world_rank", "national_rank"
    )


def top_n_per_year(rankings: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` best-ranked rows of each ranking year; revisions and copies take separate places.

    Rows outside the first ``n`` world ranks of their year (ties included) can never be
    chosen, so a rank filter -- planned as a partial per-year limit before the shuffle -- runs
    first and only the surviving rows have their names cleaned for the tie-breaking order.
    """
    rows = rankings.where(
        F.col("institution").isNotNull() & F.col("year").isNotNull() & F.col("world_rank").isNotNull()
    )
    by_rank = Window.partitionBy("year").orderBy("world_rank")
    near_top = rows.withColumn("_r", F.rank().over(by_rank)).where(F.col("_r") <= F.lit(n)).drop("_r")
    order = [
        F.col("world_rank").asc(),
        F.col("institution").asc_nulls_first(),
        F.col("national_rank").asc_nulls_first(),
        F.col("country").asc_nulls_first(),
    ]
    return top_n_per_group(clean_institutions(near_top), ["year"], order, n).select(
        "year", "position", "institution", "world_rank", "national_rank", "country"
    )


def _yearly_best(rankings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Smallest non-null world rank per (cleaned institution, year) and values of ``by``; null where there is none.

    A ranking has about one row per institution and year, so reducing raw names first would shuffle
    nearly all rows once more and save few cleanings.
    """
    return (
        rankings.where(F.col("institution").isNotNull() & F.col("year").isNotNull())
        .groupBy(clean_name("institution").alias("institution"), "year", *by)
        .agg(F.min("world_rank").alias("world_rank"))
    )


def rank_year_over_year(rankings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each institution's best world rank per year next to its previous ranked year.

    Rows are first reduced to one per (institution, year), so the window that looks back one
    year holds at most one row per ranking year of an institution, however many raw rows a
    name has. ``rank_change`` is positive when the institution improved.

    With columns ``by``, such as the country, an institution's year has a row for each of their values,
    null included. The ranks are still those of the whole institution.
    """
    yearly = _yearly_best(rankings, by)
    w = Window.partitionBy("institution").orderBy("year")
    if by:
        # The frames are ranges of years, since a year may have several rows; as a long, no year is too small for them.
        w = Window.partitionBy("institution").orderBy(F.col("year").cast("long"))
        yearly = yearly.withColumn("world_rank", F.min("world_rank").over(w.rangeBetween(0, 0)))
        previous = F.max(F.struct("year", "world_rank")).over(w.rangeBetween(Window.unboundedPreceding, -1))
    else:
        previous = F.lag(F.struct("year", "world_rank")).over(w)
    return (
        yearly.where(F.col("world_rank").isNotNull())
        .withColumn("previous", previous)
        .withColumn("prev_year", F.col("previous.year"))
        .withColumn("prev_world_rank", F.col("previous.world_rank"))
        .withColumn("rank_change", F.col("prev_world_rank") - F.col("world_rank"))
        .select("institution", "year", *by, "world_rank", "prev_year", "prev_world_rank", "rank_change")
    )


def country_rank_mobility(rankings: DataFrame) -> DataFrame:
    """Per country and year: institutions that rose, fell or kept their rank, or were ranked for the first time.

    An institution counts once in each country it is listed under that year, whatever its country
    was before.
    """
    change = F.col("rank_change")
    return (
        rank_year_over_year(rankings, by=["country"])
        .where(F.col("country").isNotNull())
        .groupBy("country", "year")
        .agg(
            F.count_if(change > 0).alias("rose"),
            F.count_if(change < 0).alias("fell"),
            F.count_if(change == 0).alias("kept"),
            F.count_if(F.col("prev_year").isNull()).alias("first_ranked"),
        )
    )


def biggest_rank_movers(rankings: DataFrame, n: int = 100) -> DataFrame:
    """Per year, the ``n`` institutions that climbed most since their previous ranked year."""
    changes = rank_year_over_year(rankings).where(F.col("rank_change").isNotNull())
    order = [F.col("rank_change").desc(), F.col("institution").asc()]
    return top_n_per_group(changes, ["year"], order, n).select(
        "year", "position", "institution", "world_rank", "prev_world_rank", "rank_change"
    )


def country_year_summary(rankings: DataFrame) -> DataFrame:
    """Per (country, year): ranked rows, distinct cleaned institutions, best rank and mean score.

    Rows are first reduced per (country, year, raw name), so names are cleaned once per
    distinct raw name of a country-year.
    """
    per_raw = (
        rankings.where(F.col("country").isNotNull() & F.col("year").isNotNull())
        .groupBy("country", "year", "institution")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("world_rank").alias("best"),
            F.sum("score").alias("score_sum"),
            F.count("score").alias("scores"),
        )
    )
    return (
        per_raw.withColumn("institution", clean_name("institution"))
        .groupBy("country", "year")
        .agg(
            F.sum("rows").alias("ranked_rows"),
            F.count_distinct("institution").alias("institutions"),
            F.min("best").alias("best_world_rank"),
            (F.sum("score_sum") / F.sum("scores")).alias("mean_score"),
        )
    )


def duplicate_institution_years(rankings: DataFrame) -> DataFrame:
    """Institution-years reported more than once, with the spread of their world ranks."""
    per_raw = (
        rankings.where(F.col("institution").isNotNull() & F.col("year").isNotNull())
        .groupBy("institution", "year", "world_rank")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        per_raw.withColumn("institution", clean_name("institution"))
        .groupBy("institution", "year")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("world_rank").alias("distinct_world_ranks"),
            F.min("world_rank").alias("min_world_rank"),
            F.max("world_rank").alias("max_world_rank"),
        )
        .where(F.col("row_count") >= 2)
    )


def country_share_of_top_n(rankings: DataFrame, n: int = 1000) -> DataFrame:
    """How the top-``n`` latest-ranking list splits by country (null country is one row)."""
    top = top_n_ranked(latest_ranking(rankings), n)
    per_country = top.groupBy("country").agg(F.count(F.lit(1)).alias("institutions"))
    # At most ``n`` countries remain, so one window over all of them is cheap.
    total = F.sum("institutions").over(Window.partitionBy())
    return per_country.select("country", "institutions", (F.col("institutions") / total).alias("share"))


def ranking_turnover(rankings: DataFrame) -> DataFrame:
    """Per ranking year: institutions ranked, newly entered, ranked for the first time, and dropped.

    An institution (cleaned name) is ranked in a year when it has a row with that non-null
    year. ``entered`` counts institutions ranked this year but not in the previous ranking
    year, ``first_time`` those never ranked before, and ``exited`` those ranked in the
    previous ranking year but not this one; the three are null for the first ranking year.
    Presence is reduced to one row per (institution, year) before the look-back window, and
    the ranking years themselves are a calendar-bounded handful.
    """
    per_raw = rankings.where(F.col("institution").isNotNull() & F.col("year").isNotNull()).select(
        "institution", "year"
    ).distinct()
    present = per_raw.select(clean_name("institution").alias("institution"), "year").distinct()
    own = Window.partitionBy("institution").orderBy("year")
    marked = present.withColumn("own_prev", F.lag("year").over(own)).withColumn("own_next", F.lead("year").over(own))
    years = present.select("year").distinct()
    calendar = years.withColumn("prev_year", F.lag("year").over(Window.orderBy("year"))).withColumn(
        "next_year", F.lead("year").over(Window.orderBy("year"))
    )
    # The calendar holds one row per ranking year, so broadcasting it is bounded by the calendar.
    rows = marked.join(F.broadcast(calendar), "year")
    entered = F.col("own_prev").isNull() | (F.col("own_prev") != F.col("prev_year"))
    exited = F.col("own_next").isNull() | (F.col("own_next") != F.col("next_year"))
    # Each presence counts towards its own year and, as a possible exit, towards the next one.
    events = rows.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("year").alias("at"),
                    F.lit(1).alias("ranked"),
                    entered.cast("int").alias("entered"),
                    F.col("own_prev").isNull().cast("int").alias("first_time"),
                    F.lit(0).alias("exited"),
                ),
                F.struct(
                    F.col("next_year").alias("at"),
                    F.lit(0).alias("ranked"),
                    F.lit(0).alias("entered"),
                    F.lit(0).alias("first_time"),
                    F.coalesce(exited.cast("int"), F.lit(0)).alias("exited"),
                ),
            )
        )
    ).where(F.col("at").isNotNull())
    totals = events.groupBy(F.col("at").alias("year")).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("ranked", "entered", "first_time", "exited")]
    )
    first = F.col("prev_year").isNull()
    return totals.join(F.broadcast(calendar.select("year", "prev_year")), "year").select(
        "year",
        "ranked",
        F.when(~first, F.col("entered")).alias("entered"),
        F.when(~first, F.col("first_time")).alias("first_time"),
        F.when(~first, F.col("exited")).alias("exited"),
    )


def institution_rank_summary(rankings: DataFrame) -> DataFrame:
    """Per cleaned institution: years ranked, first and last ranked year, best and worst rank.

    Only rows with a non-null institution and year count. Years are reduced per raw name
    first (distinct years and rank extremes), so names are cleaned once per distinct raw name.
    """
    per_raw = (
        rankings.where(F.col("institution").isNotNull() & F.col("year").isNotNull())
        .groupBy("institution", "year")
        .agg(F.min("world_rank").alias("best"), F.max("world_rank").alias("worst"))
    )
    return (
        per_raw.withColumn("institution", clean_name("institution"))
        .groupBy("institution")
        .agg(
            F.count_distinct("year").alias("years_ranked"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min("best").alias("best_world_rank"),
            F.max("worst").alias("worst_world_rank"),
        )
    )
