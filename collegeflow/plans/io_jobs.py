"""Named jobs that write and read files: archives, exchange round trips and the batch itself.

Published outputs (the ORC archive, the batch datasets) live at stable paths under the
session's shared work folder (:func:`collegeflow.sources.workspace.table_path`) and each run
replaces them; exchange round trips use a fresh folder per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collegeflow.operators.ranking import clean_institutions
from collegeflow.plans.admissions_jobs import (
    GLOBAL_RANK_TRENDS_SQL,
    HIGH_PROBABILITY_SQL,
    RECOMMENDED_SQL,
    STATE_TRENDS_SQL,
    STATE_TRENDS_YEAR_SQL,
)
from collegeflow.plans.batch import DATASETS, BatchParams, publish_batch, run_batch
from collegeflow.plans.ranking_jobs import RANK_HISTORY_SQL, RANKING_YEARS, TOP_N_RANKED_SQL
from collegeflow.sources import versions
from collegeflow.sources.files import read_input, read_source, write_exchange
from collegeflow.sources.schemas import COLLEGE_ADMISSIONS_SCHEMA
from collegeflow.sources.workspace import fresh_folder, publish_table, table_path

# CSV options that keep text exactly: no trimming, quotes doubled inside quoted fields and
# embedded line breaks allowed. Nulls are written as bare empty fields and empty strings as a
# quoted "" field.
CSV_EXCHANGE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
}
# On reading, Spark compares each parsed field with ``nullValue``; a bare empty field parses
# as ``nullValue`` itself, while a quoted "" parses as the empty string. An improbable marker
# keeps the two apart (a field holding exactly that text would read as null).
CSV_EXCHANGE_READ_OPTIONS = {**CSV_EXCHANGE_OPTIONS, "nullValue": "\u0000null\u0000"}


def archive_table(df: DataFrame, path: str, file_format: str = "orc") -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the rows read back from the archive."""
    return publish_table(df, path, file_format=file_format)


def exchange_round_trip(
    df: DataFrame, path: str, file_format: str, options=None, schema=None, read_options=None
) -> DataFrame:
    """Write ``df`` for exchange and read it back with an optional declared schema.

    ``read_options`` default to the write ``options``.
    """
    write_exchange(df, path, file_format, options)
    return read_source(df.sparkSession, path, file_format, read_options or options, schema)


def rankings_orc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ranking table as ORC, replacing the archive, and read it back."""
    return archive_table(read_input(spark, data_dir, "world_rankings"), table_path(spark, "world_rankings_orc"), "orc")


RANKINGS_SQL = "SELECT * FROM world_rankings"


def rankings_avro_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange the ranking table through Avro files and read them back."""
    return exchange_round_trip(
        read_input(spark, data_dir, "world_rankings"), fresh_folder(spark, "rankings-avro"), "avro"
    )


def admissions_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange the raw admissions snapshot as headed CSV and read it back with its declared schema."""
    return exchange_round_trip(
        read_input(spark, data_dir, "college_admissions"),
        fresh_folder(spark, "admissions-csv"),
        "csv",
        CSV_EXCHANGE_OPTIONS,
        COLLEGE_ADMISSIONS_SCHEMA,
        CSV_EXCHANGE_READ_OPTIONS,
    )


ADMISSIONS_SQL = "SELECT * FROM college_admissions"

BATCH_PARAMS = BatchParams(pivot_years=RANKING_YEARS)


def admissions_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch, replacing the published datasets; one row per dataset with its row count."""
    return run_batch(spark, data_dir, table_path(spark, "admissions_datasets"), "parquet", BATCH_PARAMS)


def publish_outputs_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven datasets written as ORC, replacing earlier copies; one row per dataset read back."""
    return run_batch(spark, data_dir, table_path(spark, "admissions_datasets_orc"), "orc", BATCH_PARAMS)


def resume_batch(spark: SparkSession, data_dir: str, out_dir: str, file_format: str = "parquet") -> DataFrame:
    """Rerun the batch into ``out_dir``, rewriting only missing, partial or stale datasets."""
    return publish_batch(spark, data_dir, out_dir, file_format, BATCH_PARAMS)


_DATASET_SQL = {
    "global_rnk_trends": GLOBAL_RANK_TRENDS_SQL,
    "top_universities_per_year": RANK_HISTORY_SQL,
    "top_n_ranked_universities": TOP_N_RANKED_SQL,
    "state_trends": STATE_TRENDS_SQL,
    "state_trends_year": STATE_TRENDS_YEAR_SQL,
    "recommended": RECOMMENDED_SQL,
    "high_probability": HIGH_PROBABILITY_SQL,
}

BATCH_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, (SELECT count(*) FROM ({_DATASET_SQL[name]})) AS row_count" for name in DATASETS
)


def merge_latest_batch(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge one year's ranking batch into a table of each institution's latest-year rows.

    ``stored`` holds (institution, year, world_rank, national_rank, country) rows, institution
    already cleaned; ``batch`` holds raw ranking rows of one year. Per institution the greater
    year wins; when the years are equal the batch's rows replace the stored ones, so applying
    the same batch twice changes nothing.
    """
    cols = ["institution", "year", "world_rank", "national_rank", "country"]
    order = lambda src: (2 * F.col("year").cast("long") + src).alias("_order")
    both = (
        clean_institutions(batch)
        .where(F.col("institution").isNotNull() & F.col("year").isNotNull())
        .select(*cols, order(1))
    )
    if stored is not None:
        both = stored.select(*cols, order(0)).unionByName(both)
    # A number as the order lets rows be grouped by hashing; joined by name alone, the groups stay where they are.
    best = both.groupBy(F.col("institution").alias("_name")).agg(F.max("_order").alias("_best")).hint("shuffle_hash")
    return both.join(best, F.expr("institution = _name AND _order >= _best"), "left_semi").select(*cols)


LATEST_TABLE_SCHEMA = "institution string, year int, world_rank int, national_rank int, country string"


def upsert_ranking_batch(spark: SparkSession, table_root: str, batch: DataFrame) -> None:
    """Merge one year's ranking batch into the maintained latest-ranking table at ``table_root``.

    The table is versioned (:mod:`collegeflow.sources.versions`), so readers see it before or after
    the batch, never in between, and each version cuts the lineage of the previous merges.
    """
    newest = versions.current(spark, table_root)
    stored = None if newest is None else versions.read_version(spark, table_root, schema=LATEST_TABLE_SCHEMA)
    versions.commit(merge_latest_batch(stored, batch), table_root)


def read_ranking_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current maintained latest-ranking table."""
    return versions.read_version(spark, table_root, schema=LATEST_TABLE_SCHEMA)
