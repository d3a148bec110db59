"""The admissions batch: read three raw tables and publish seven result datasets.

Datasets and their recipes:

* ``global_rnk_trends``          -- admissions figures full-outer-joined with latest rankings;
* ``top_universities_per_year``  -- world-rank history, one column per year;
* ``top_n_ranked_universities``  -- the first N latest-ranking rows, renumbered;
* ``state_trends``               -- applicants and admissions per state;
* ``state_trends_year``          -- the same per (state, year), stacking 2015 and 2016 snapshots;
* ``recommended``                -- colleges whose 25th percentile bands the applicant meets;
* ``high_probability``           -- colleges whose 75th percentile bands the applicant meets.

Every dataset is a versioned table (:mod:`collegeflow.sources.versions`), replaced as a whole: its
readers see the old rows until all new ones are written. Each version records the fingerprint of its
inputs, so a rerun after a failure writes exactly the datasets that are missing, incomplete or built
from other inputs, and a rerun after success writes nothing. :func:`read_dataset` reads one.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collegeflow.operators.matching import (
    DEFAULT_APPLICANT,
    complete_score_bands,
    high_probability_colleges,
    recommended_colleges,
)
from collegeflow.operators.ranking import latest_ranking, rank_history_pivot, top_n_ranked
from collegeflow.operators.trends import (
    admissions_with_ranking,
    prepare_admissions,
    prepare_colleges,
    state_totals,
    state_totals_by_year,
)
from collegeflow.sources import versions
from collegeflow.sources.exports import read_csv_export
from collegeflow.sources.files import WRITE_FORMATS, read_input

DATASETS = (
    "global_rnk_trends",
    "top_universities_per_year",
    "top_n_ranked_universities",
    "state_trends",
    "state_trends_year",
    "recommended",
    "high_probability",
)

INPUT_TABLES = ("world_rankings", "college_admissions", "college_data")


@dataclass(frozen=True)
class BatchParams:
    """Parameters of the batch; the defaults are those of the published datasets."""

    top_n: int = 1000
    applicant: Mapping[str, int] = field(default_factory=lambda: dict(DEFAULT_APPLICANT))
    admissions_year: int = 2015
    colleges_year: int = 2016
    pivot_years: Sequence[int] | None = None

    def as_json(self) -> str:
        return json.dumps(
            {
                "top_n": self.top_n,
                "applicant": dict(sorted(self.applicant.items())),
                "admissions_year": self.admissions_year,
                "colleges_year": self.colleges_year,
                "pivot_years": list(self.pivot_years) if self.pivot_years is not None else None,
            },
            sort_keys=True,
        )


def build_datasets(
    rankings: DataFrame,
    college_admissions: DataFrame,
    college_data: DataFrame,
    params: BatchParams = BatchParams(),
    latest: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The seven datasets as lazy DataFrames, in publishing order.

    ``latest`` may pass the latest ranking rows already computed from ``rankings`` (they feed
    two datasets and three joins).
    """
    admissions = prepare_admissions(college_admissions)
    latest = latest_ranking(rankings) if latest is None else latest
    colleges = prepare_colleges(college_data)
    bands = complete_score_bands(admissions)
    return {
        "global_rnk_trends": admissions_with_ranking(admissions, latest),
        "top_universities_per_year": rank_history_pivot(rankings, params.pivot_years),
        "top_n_ranked_universities": top_n_ranked(latest, params.top_n),
        "state_trends": state_totals(admissions),
        "state_trends_year": state_totals_by_year(admissions, colleges, params.admissions_year, params.colleges_year),
        "recommended": recommended_colleges(bands, params.applicant),
        "high_probability": high_probability_colleges(bands, params.applicant),
    }


def read_inputs(
    spark: SparkSession,
    data_dir: str,
    input_format: str = "parquet",
    paths: Mapping[str, str] | None = None,
    options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """The three raw inputs of the batch in their declared schemas.

    Parquet tables are read as ``<data_dir>/<table>.parquet``; CSV exports as
    ``<data_dir>/<table>.csv`` unless ``paths`` names each file (for example exports with
    spreadsheet headers), and are mapped to the same schemas; ``options`` go to the CSV reader.
    """
    if input_format == "parquet":
        return {t: read_input(spark, data_dir, t) for t in INPUT_TABLES}
    if input_format == "csv":
        located = dict(paths or {})
        return {
            t: read_csv_export(spark, located.get(t, f"{data_dir.rstrip('/')}/{t}.csv"), t, options) for t in INPUT_TABLES
        }
    raise ValueError(f"unsupported input format {input_format!r}; expected 'parquet' or 'csv'")


def inputs_fingerprint(inputs: Mapping[str, DataFrame], params: BatchParams) -> str:
    """A content fingerprint of the given input columns and the parameters.

    Each table contributes its row count and the sum of a 64-bit hash of every row, which is
    independent of file layout and row order; one distributed aggregation per table.
    """
    parts = {}
    for name, df in sorted(inputs.items()):
        row = df.agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")), F.lit(0)).alias(
                "h"
            ),
        ).first()
        parts[name] = [int(row["n"]), str(row["h"])]
    payload = json.dumps({"inputs": parts, "params": json.loads(params.as_json())}, sort_keys=True)
    return hashlib.sha256(payload.encode()).hexdigest()


def read_dataset(spark: SparkSession, out_dir: str, name: str, file_format: str = "parquet") -> DataFrame:
    """The current rows of one published dataset."""
    return versions.read_version(spark, f"{out_dir}/{name}", file_format=file_format)


def dataset_row_counts(spark: SparkSession, out_dir: str, file_format: str = "parquet") -> DataFrame:
    """One row per dataset with the number of rows read back from its published files."""
    parts = [
        read_dataset(spark, out_dir, name, file_format).agg(
            F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("row_count")
        )
        for name in DATASETS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    file_format: str = "parquet",
    params: BatchParams = BatchParams(),
    force: bool = False,
    input_format: str = "parquet",
    input_paths: Mapping[str, str] | None = None,
    input_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the seven datasets under ``out_dir`` and return their read-back row counts.

    Without ``force`` a dataset is skipped when its current version was built from the same inputs
    and parameters; otherwise it is replaced as a whole.
    Inputs are the Parquet tables of ``data_dir`` or, with ``input_format="csv"``, headed CSV
    exports (see :func:`read_inputs`).
    """
    if file_format not in WRITE_FORMATS:
        raise ValueError(f"unsupported output format {file_format!r}; expected one of {WRITE_FORMATS}")
    inputs = read_inputs(spark, data_dir, input_format, input_paths, input_options)
    prepared = _prepared_inputs(inputs)
    try:
        # Fingerprinting the pruned, cached inputs reads each table once and fills the cache
        # the dataset writes then use; columns no dataset reads cannot make a dataset stale.
        fingerprint = inputs_fingerprint(dict(zip(INPUT_TABLES, prepared)), params)
        stamp = f"{file_format}:{fingerprint}"
        newest = {name: versions.current(spark, f"{out_dir}/{name}") for name in DATASETS}
        todo = [name for name, last in newest.items() if force or last is None or last["note"] != stamp]
        if todo:
            latest = latest_ranking(prepared[0]).persist()
            prepared = (*prepared, latest)
            datasets = build_datasets(*prepared[:3], params, latest=latest)
            for name in todo:
                versions.commit(datasets[name], f"{out_dir}/{name}", file_format=file_format, note=stamp)
    finally:
        for df in prepared:
            df.unpersist()
    return dataset_row_counts(spark, out_dir, file_format)


def pruned_inputs(inputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The three inputs reduced to the columns the datasets use (lazy)."""
    return {
        "world_rankings": inputs["world_rankings"].select(
            "institution", "year", "world_rank", "national_rank", "country"
        ),
        "college_admissions": inputs["college_admissions"].select(
            "unit_id", "name", "applicants_total", "admissions_total", "enrolled_total", "state_abbreviation",
            "sat_reading_25", "sat_reading_75", "sat_math_25", "sat_math_75", "sat_writing_25", "sat_writing_75",
        ),
        "college_data": inputs["college_data"].select("college_name", "apps", "accept"),
    }


def _prepared_inputs(inputs: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The pruned inputs, cached while the datasets are written.

    Rankings feed three datasets and admissions five; caching the pruned inputs saves
    re-reading them per dataset. Cached blocks lost with an executor are recomputed from the
    files, so caching never affects results.
    """
    pruned = pruned_inputs(inputs)
    return tuple(pruned[t].persist() for t in INPUT_TABLES)


def run_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    file_format: str = "parquet",
    params: BatchParams = BatchParams(),
    input_format: str = "parquet",
    input_paths: Mapping[str, str] | None = None,
    input_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the whole batch, replacing every dataset, and return the read-back row counts."""
    return publish_batch(
        spark, data_dir, out_dir, file_format, params, True, input_format, input_paths, input_options
    )
