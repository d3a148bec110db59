"""Data-quality operators: renaming, missing values, duplicates, rule checks and name audits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collegeflow.functions.missing import is_missing
from collegeflow.functions.text import clean_name


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``mapping``, one after another; unknown names are ignored.

    Because renames apply in order, ``{"a": "b", "b": "c"}`` turns ``a`` into ``c``.
    """
    return df.withColumnsRenamed(dict(mapping))


def missing_counts(df: DataFrame) -> DataFrame:
    """One row holding, under each column's own name, the count of its missing cells."""
    return df.agg(*[F.count_if(is_missing(f.name, f.dataType)).alias(f.name) for f in df.schema.fields])


def missing_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): missing cells and the table's row count; one scan per table."""
    parts = []
    for table, df in tables.items():
        fields = df.schema.fields
        wide = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)],
        )
        stack_args = ", ".join(f"'{f.name}', m{i}" for i, f in enumerate(fields))
        parts.append(
            wide.select(
                F.lit(table).alias("table_name"),
                F.expr(f"stack({len(fields)}, {stack_args}) as (column_name, missing_count)"),
                F.col("__rows").alias("row_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (nulls equal) and the difference.

    Counting per distinct row combines map-side, so a row repeated millions of times costs
    one partial count per task.
    """
    parts = []
    for table, df in tables.items():
        counted = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            counted.agg(
                F.lit(table).alias("table_name"),
                F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_row_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_row_count"))


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(clean_name(c)) == "")


def _failures(df: DataFrame, key: str, rules: Mapping[str, Column]) -> DataFrame:
    """One row per (key, failing rule); a null comparison counts as passing."""
    checks = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    return df.select(key, F.explode(F.filter(checks, lambda r: r.isNotNull())).alias("rule"))


def admissions_rules() -> dict[str, Column]:
    """Basic consistency rules of one raw admissions row."""
    sections = ("reading", "math", "writing")
    lo = [F.col(f"sat_{s}_25") for s in sections]
    hi = [F.col(f"sat_{s}_75") for s in sections]
    bands = lo + hi
    inverted = F.lit(False)
    for a, b in zip(lo, hi):
        inverted = inverted | F.coalesce(a > b, F.lit(False))
    out_of_range = F.lit(False)
    for b in bands:
        out_of_range = out_of_range | F.coalesce((b < 200) | (b > 800), F.lit(False))
    return {
        "name_missing": _blank(F.col("name")),
        "count_missing": F.col("applicants_total").isNull()
        | F.col("admissions_total").isNull()
        | F.col("enrolled_total").isNull(),
        "admitted_over_applied": F.col("admissions_total") > F.col("applicants_total"),
        "enrolled_over_admitted": F.col("enrolled_total") > F.col("admissions_total"),
        "band_inverted": inverted,
        "band_out_of_range": out_of_range,
    }


def validate_admissions(college_admissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct admissions units into (failures, passing units).

    Failures have one row per (unit_id, rule broken); passing units keep all raw columns.
    """
    units = college_admissions.dropDuplicates(["unit_id"])
    failures = _failures(units, "unit_id", admissions_rules())
    passing = units.join(failures.select("unit_id").distinct(), "unit_id", "left_anti")
    return failures, passing


def college_data_rules() -> dict[str, Column]:
    """Basic consistency rules of one 2016 college row."""
    percent_cols = ("top10perc", "top25perc", "phd", "terminal", "perc_alumni", "grad_rate")
    over = F.lit(False)
    for c in percent_cols:
        over = over | F.coalesce(F.col(c) > 100, F.lit(False))
    return {
        "accept_over_apps": F.col("accept") > F.col("apps"),
        "enroll_over_accept": F.col("enroll") > F.col("accept"),
        "percent_over_100": over,
        "count_missing": F.col("apps").isNull() | F.col("accept").isNull(),
    }


def validate_college_data(college_data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-rule counts of distinct failing rows with every rule present, failing rows with their rules)."""
    rules = college_data_rules()
    distinct_rows = college_data.distinct()
    flagged = distinct_rows.select(
        "*", *[F.coalesce(cond, F.lit(False)).alias(f"__{name}") for name, cond in rules.items()]
    )
    counts = flagged.agg(*[F.count_if(F.col(f"__{name}")).alias(name) for name in rules])
    stack_args = ", ".join(f"'{name}', {name}" for name in rules)
    summary = counts.select(F.expr(f"stack({len(rules)}, {stack_args}) as (rule, rows)"))
    failing = flagged.select(
        *college_data.columns,
        F.filter(
            F.array(*[F.when(F.col(f"__{name}"), F.lit(name)) for name in rules]), lambda r: r.isNotNull()
        ).alias("rules"),
    ).where(F.size("rules") > 0)
    return summary, failing


def validate_world_rankings(rankings: DataFrame) -> DataFrame:
    """Rows breaking each ranking rule; all five rules are always reported.

    Name-based rules are evaluated on per-(raw name, year) row counts, so names are cleaned
    once per distinct raw name, and repeated institution-years come from per-(name, year)
    counts (combined map-side) instead of a window over each institution's rows.
    """
    per_row = rankings.agg(
        F.count_if(F.col("year").isNull()).alias("year_missing"),
        F.count_if(F.col("world_rank").isNull()).alias("world_rank_missing"),
        F.count_if(F.coalesce((F.col("world_rank") <= 0) | (F.col("national_rank") <= 0), F.lit(False))).alias(
            "rank_not_positive"
        ),
    )
    per_name = (
        rankings.groupBy("institution", "year")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("inst", clean_name("institution"))
    )
    missing = per_name.agg(
        F.coalesce(F.sum(F.when(_blank(F.col("institution")), F.col("n"))), F.lit(0)).cast("long").alias("missing")
    )
    repeated = (
        per_name.where(F.col("inst").isNotNull() & F.col("year").isNotNull())
        .groupBy("inst", "year")
        .agg(F.sum("n").alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).cast("long").alias("repeated"))
    )
    rules = ("year_missing", "world_rank_missing", "rank_not_positive")
    stacked = ", ".join(f"'{r}', {r}" for r in rules)
    return (
        missing.select(F.lit("institution_missing").alias("rule"), F.col("missing").alias("row_count"))
        .unionByName(per_row.select(F.expr(f"stack(3, {stacked}) as (rule, row_count)")))
        .unionByName(
            repeated.select(F.lit("repeated_institution_year").alias("rule"), F.col("repeated").alias("row_count"))
        )
    )


def incomplete_score_rows(college_admissions: DataFrame) -> DataFrame:
    """Admissions rows missing the name or any SAT band, with how many of the seven are missing."""
    cols = [
        "name", "sat_reading_25", "sat_reading_75", "sat_math_25", "sat_math_75", "sat_writing_25", "sat_writing_75"
    ]
    missing = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    return college_admissions.select("unit_id", missing.cast("int").alias("missing_count")).where(
        F.col("missing_count") >= 1
    )


def inverted_score_bands(college_admissions: DataFrame) -> DataFrame:
    """Per distinct unit and SAT section: the bands when the 25th exceeds the 75th percentile."""
    units = college_admissions.dropDuplicates(["unit_id"])
    sections = F.array(
        *[
            F.struct(F.lit(s).alias("section"), F.col(f"sat_{s}_25").alias("p25"), F.col(f"sat_{s}_75").alias("p75"))
            for s in ("reading", "math", "writing")
        ]
    )
    return (
        units.select("unit_id", clean_name("name").alias("Name"), F.inline(sections))
        .where(F.col("p25") > F.col("p75"))
        .select("unit_id", "section", "Name", "p25", "p75")
    )


def invalid_applicant_scores(applicant_scores: DataFrame) -> DataFrame:
    """Per distinct submission and SAT section: missing scores and scores outside 200-800 or off the 10-point grid."""
    subs = applicant_scores.dropDuplicates(["submission_id"])
    sections = F.array(
        *[
            F.struct(F.lit(s).alias("section"), F.col(f"sat_{s}_score").alias("score"))
            for s in ("reading", "writing", "math")
        ]
    )
    score = F.col("score")
    problem = (
        F.when(score.isNull(), F.lit("missing"))
        .when((score < 200) | (score > 800) | (score % 10 != 0), F.lit("out_of_range"))
    )
    return (
        subs.select("submission_id", "applicant_id", F.inline(sections))
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("submission_id", "section", "applicant_id", "score", "problem")
    )


def raw_names(columns: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-null raw names drawn from several (column name -> DataFrame) sources."""
    parts = [df.select(F.col(c).alias("raw_name")) for c, df in columns.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("raw_name").isNotNull()).distinct()


def clean_name_map(names: DataFrame) -> DataFrame:
    """Every distinct raw name next to its cleaned form."""
    return names.select("raw_name", clean_name("raw_name").alias("clean_name"))


def name_collisions(names: DataFrame) -> DataFrame:
    """Cleaned names reached by two or more distinct raw names, with those raw names sorted.

    Only names whose cleaned form is shared are collected: each group's size is first counted
    (map-side combined), and the collected list is the collision itself, which is the output.
    """
    mapped = clean_name_map(names)
    counts = mapped.groupBy("clean_name").agg(F.count(F.lit(1)).alias("raw_name_count")).where(
        F.col("raw_name_count") >= 2
    )
    return (
        mapped.join(counts, "clean_name", "left_semi")
        .groupBy("clean_name")
        .agg(F.count(F.lit(1)).alias("raw_name_count"), F.array_sort(F.collect_list("raw_name")).alias("raw_names"))
    )


__all__ = [
    "admissions_rules",
    "clean_name_map",
    "college_data_rules",
    "duplicate_report",
    "incomplete_score_rows",
    "invalid_applicant_scores",
    "inverted_score_bands",
    "missing_counts",
    "missing_value_profile",
    "name_collisions",
    "raw_names",
    "rename_columns",
    "validate_admissions",
    "validate_college_data",
    "validate_world_rankings",
]
