"""Named jobs over the world ranking table, each with SQL stating its result.

Every job takes a session and the folder holding the raw tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collegeflow.operators import ranking as rk
from collegeflow.operators.correlation import CRITERIA, criteria_correlation
from collegeflow.operators.rank_levels import rank_level_shifts as level_shifts
from collegeflow.plans.sql import LATEST_RANKING_CTE, clean_sql, with_ctes
from collegeflow.sources.files import read_input

RANKING_YEARS = tuple(range(2012, 2024))


def _rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "world_rankings")


def latest_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ranking row from each institution's own latest ranked year, with cleaned names."""
    return rk.latest_ranking(_rankings(spark, data_dir))


LATEST_RANKING_SQL = with_ctes(LATEST_RANKING_CTE) + "\nSELECT * FROM latest"


def latest_year_per_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent ranking year of each cleaned institution."""
    return rk.latest_year_per_institution(_rankings(spark, data_dir))


LATEST_YEAR_PER_INSTITUTION_SQL = f"""
SELECT {clean_sql('institution')} AS institution, max(year) AS year FROM world_rankings GROUP BY 1
"""


def _pivot_sql(where: str) -> str:
    cols = ",\n       ".join(f'min(world_rank) FILTER (WHERE year = {y}) AS "{y}"' for y in RANKING_YEARS)
    return f"""
SELECT {clean_sql('institution')} AS institution,
       {cols}
FROM world_rankings {where}
GROUP BY 1
"""


def top_universities_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """World-rank history: one row per cleaned institution, one column per ranking year 2012-2023."""
    return rk.rank_history_pivot(_rankings(spark, data_dir), RANKING_YEARS)


RANK_HISTORY_SQL = _pivot_sql("")


def top_universities_top1000_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank history limited to rows ranked 1000 or better, one column per year 2012-2023."""
    return rk.rank_history_pivot(_rankings(spark, data_dir), RANKING_YEARS, max_rank=1000)


TOP1000_RANK_HISTORY_SQL = _pivot_sql(
    "WHERE institution IS NOT NULL AND year IS NOT NULL AND world_rank <= 1000"
)


def top_n_ranked_universities(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first N latest-ranking rows by world rank, renumbered from 1."""
    return rk.top_n_ranked(rk.latest_ranking(_rankings(spark, data_dir)), n)


TOP_N_LATEST_CTE = """
top_latest AS (
    SELECT *, CAST(row_number() OVER (
        ORDER BY world_rank ASC NULLS FIRST, year DESC, institution ASC NULLS FIRST,
                 national_rank ASC NULLS FIRST, country ASC NULLS FIRST) AS INT) AS new_world_ranking
    FROM latest
    QUALIFY new_world_ranking <= 1000
)"""

TOP_N_RANKED_SQL = with_ctes(LATEST_RANKING_CTE, TOP_N_LATEST_CTE) + "\nSELECT * FROM top_latest"


def top_n_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's ten best institutions by latest world rank."""
    return rk.top_n_per_country(_rankings(spark, data_dir), 10)


TOP_N_PER_COUNTRY_SQL = with_ctes(LATEST_RANKING_CTE) + """
SELECT country, CAST(position AS INT) AS position, institution, year, world_rank, national_rank FROM (
    SELECT *, row_number() OVER (
        PARTITION BY country
        ORDER BY world_rank, year DESC, institution ASC NULLS FIRST, national_rank ASC NULLS FIRST) AS position
    FROM latest WHERE country IS NOT NULL AND world_rank IS NOT NULL
) WHERE position <= 10
"""


def top_n_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 best-ranked rows of each ranking year."""
    return rk.top_n_per_year(_rankings(spark, data_dir), 1000)


TOP_N_PER_YEAR_SQL = f"""
SELECT year, CAST(position AS INT) AS position, institution, world_rank, national_rank, country FROM (
    SELECT *, row_number() OVER (
        PARTITION BY year
        ORDER BY world_rank, institution ASC NULLS FIRST, national_rank ASC NULLS FIRST,
                 country ASC NULLS FIRST) AS position
    FROM (SELECT {clean_sql('institution')} AS institution, year, world_rank, national_rank, country
          FROM world_rankings)
    WHERE institution IS NOT NULL AND year IS NOT NULL AND world_rank IS NOT NULL
) WHERE position <= 1000
"""


def rank_year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each institution's best world rank per year next to its previous ranked year."""
    return rk.rank_year_over_year(_rankings(spark, data_dir))


YEARLY_BEST_CTE = f"""
yearly AS (
    SELECT {clean_sql('institution')} AS institution, year, min(world_rank) AS world_rank
    FROM world_rankings
    WHERE institution IS NOT NULL AND year IS NOT NULL
    GROUP BY 1, 2
    HAVING min(world_rank) IS NOT NULL
),
changes AS (
    SELECT institution, year, world_rank,
           lag(year) OVER w AS prev_year,
           lag(world_rank) OVER w AS prev_world_rank,
           lag(world_rank) OVER w - world_rank AS rank_change
    FROM yearly
    WINDOW w AS (PARTITION BY institution ORDER BY year)
)"""

RANK_CHANGE_SQL = with_ctes(YEARLY_BEST_CTE) + "\nSELECT * FROM changes"


def country_rank_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and year, how many institutions rose, fell, kept their rank or were ranked first."""
    return rk.country_rank_mobility(_rankings(spark, data_dir))


COUNTRY_RANK_MOBILITY_SQL = with_ctes(YEARLY_BEST_CTE) + f"""
, listed AS (
    SELECT DISTINCT {clean_sql('institution')} AS institution, year, country FROM world_rankings
    WHERE institution IS NOT NULL AND year IS NOT NULL AND country IS NOT NULL
)
SELECT country, year, count(*) FILTER (WHERE rank_change > 0) AS rose,
       count(*) FILTER (WHERE rank_change < 0) AS fell, count(*) FILTER (WHERE rank_change = 0) AS kept,
       count(*) FILTER (WHERE prev_year IS NULL) AS first_ranked
FROM changes JOIN listed USING (institution, year)
GROUP BY ALL
"""


def biggest_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the 100 institutions that climbed most since their previous ranked year."""
    return rk.biggest_rank_movers(_rankings(spark, data_dir), 100)


RANK_MOVERS_SQL = with_ctes(YEARLY_BEST_CTE) + """
SELECT year, CAST(position AS INT) AS position, institution, world_rank, prev_world_rank, rank_change FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY rank_change DESC, institution) AS position
    FROM changes WHERE rank_change IS NOT NULL
) WHERE position <= 100
"""


def country_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and year: ranked rows, distinct institutions, best rank and mean score."""
    return rk.country_year_summary(_rankings(spark, data_dir))


COUNTRY_YEAR_SUMMARY_SQL = f"""
SELECT country, year, count(*) AS ranked_rows,
       count(DISTINCT {clean_sql('institution')}) AS institutions,
       min(world_rank) AS best_world_rank, avg(score) AS mean_score
FROM world_rankings WHERE country IS NOT NULL AND year IS NOT NULL
GROUP BY 1, 2
"""


def duplicate_institution_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institution-years reported more than once, with how far their world ranks disagree."""
    return rk.duplicate_institution_years(_rankings(spark, data_dir))


DUPLICATE_INSTITUTION_YEARS_SQL = f"""
SELECT institution, year, count(*) AS row_count, count(DISTINCT world_rank) AS distinct_world_ranks,
       min(world_rank) AS min_world_rank, max(world_rank) AS max_world_rank
FROM (SELECT {clean_sql('institution')} AS institution, year, world_rank FROM world_rankings)
WHERE institution IS NOT NULL AND year IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def country_top_n_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the top-1000 latest ranking list splits by country."""
    return rk.country_share_of_top_n(_rankings(spark, data_dir), 1000)


COUNTRY_TOP_N_SHARE_SQL = with_ctes(LATEST_RANKING_CTE, TOP_N_LATEST_CTE) + """
SELECT country, count(*) AS institutions, count(*) / (SELECT count(*) FROM top_latest) AS share
FROM top_latest GROUP BY 1
"""


def national_rank_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-years where national ranks contradict the order of world ranks."""
    from collegeflow.operators.inversions import national_rank_conflicts as conflicts

    return conflicts(_rankings(spark, data_dir))


NATIONAL_RANK_CONFLICTS_SQL = """
WITH used AS (
    SELECT country, year, world_rank, national_rank FROM world_rankings
    WHERE country IS NOT NULL AND year IS NOT NULL AND world_rank IS NOT NULL AND national_rank IS NOT NULL
),
sizes AS (SELECT country, year, count(*) AS row_count FROM used GROUP BY 1, 2),
pairs AS (
    SELECT a.country, a.year, count(*) AS inversion_pairs
    FROM used a JOIN used b
      ON a.country = b.country AND a.year = b.year
     AND a.world_rank < b.world_rank AND a.national_rank > b.national_rank
    GROUP BY 1, 2
)
SELECT s.country, s.year, s.row_count, p.inversion_pairs
FROM sizes s JOIN pairs p ON s.country = p.country AND s.year = p.year
"""


def ranking_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ranking year: institutions ranked, entered, ranked for the first time, and dropped."""
    return rk.ranking_turnover(_rankings(spark, data_dir))


RANKING_TURNOVER_SQL = f"""
WITH present AS (
    SELECT DISTINCT {clean_sql('institution')} AS institution, year FROM world_rankings
    WHERE institution IS NOT NULL AND year IS NOT NULL
),
marked AS (
    SELECT *, lag(year) OVER (PARTITION BY institution ORDER BY year) AS own_prev,
              lead(year) OVER (PARTITION BY institution ORDER BY year) AS own_next
    FROM present
),
calendar AS (
    SELECT year, lag(year) OVER (ORDER BY year) AS prev_year, lead(year) OVER (ORDER BY year) AS next_year
    FROM (SELECT DISTINCT year FROM present)
),
arrivals AS (
    SELECT m.year, count(*) AS ranked,
           count(*) FILTER (WHERE own_prev IS NULL OR own_prev <> prev_year) AS entered,
           count(*) FILTER (WHERE own_prev IS NULL) AS first_time
    FROM marked m JOIN calendar c ON m.year = c.year GROUP BY 1
),
departures AS (
    SELECT c.next_year AS year, count(*) FILTER (WHERE own_next IS NULL OR own_next <> c.next_year) AS exited
    FROM marked m JOIN calendar c ON m.year = c.year WHERE c.next_year IS NOT NULL GROUP BY 1
)
SELECT a.year, a.ranked,
       CASE WHEN c.prev_year IS NOT NULL THEN a.entered END AS entered,
       CASE WHEN c.prev_year IS NOT NULL THEN a.first_time END AS first_time,
       CASE WHEN c.prev_year IS NOT NULL THEN coalesce(d.exited, 0) END AS exited
FROM arrivals a JOIN calendar c ON a.year = c.year LEFT JOIN departures d ON a.year = d.year
"""


def institution_rank_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned institution: years ranked, first and last ranked year, best and worst world rank."""
    return rk.institution_rank_summary(_rankings(spark, data_dir))


INSTITUTION_RANK_SUMMARY_SQL = f"""
SELECT institution, count(DISTINCT year) AS years_ranked, min(year) AS first_year, max(year) AS last_year,
       min(world_rank) AS best_world_rank, max(world_rank) AS worst_world_rank
FROM (SELECT {clean_sql('institution')} AS institution, year, world_rank FROM world_rankings
      WHERE institution IS NOT NULL AND year IS NOT NULL)
GROUP BY 1
"""


def ranking_criteria_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the rank correlation of each ranking criterion with the world rank."""
    return criteria_correlation(_rankings(spark, data_dir))


RANKING_CRITERIA_CORRELATION_SQL = f"""
WITH used AS (
    SELECT year, criterion, world_rank, value FROM (SELECT year, world_rank, {", ".join(CRITERIA)} FROM world_rankings)
    UNPIVOT (value FOR criterion IN ({", ".join(CRITERIA)}))
    WHERE year IS NOT NULL AND world_rank IS NOT NULL
),
placed AS (
    SELECT *, rank() OVER (PARTITION BY year, criterion ORDER BY world_rank)
              + (count(*) OVER (PARTITION BY year, criterion, world_rank) - 1) / 2.0 AS x,
              rank() OVER (PARTITION BY year, criterion ORDER BY value)
              + (count(*) OVER (PARTITION BY year, criterion, value) - 1) / 2.0 AS y
    FROM used
)
SELECT year, criterion, count(*) AS row_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM placed GROUP BY 1, 2
"""


def rank_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years in which an institution's world rank moved to a lasting new level."""
    return level_shifts(rk.rank_year_over_year(_rankings(spark, data_dir)).select("institution", "year", "world_rank"))
