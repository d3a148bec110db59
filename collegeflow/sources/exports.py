"""Reading the raw tables from headed CSV exports.

Exports name their columns in several styles: spreadsheet headers of the admissions snapshot
(``"Applicants total"``, ``"SAT Math 25th percentile score"``), dotted names in the college
file (``"F.Undergrad"``, ``"Room.Board"``), and a blank first header for the college name,
which Spark reads as ``_c0``. Each file is read with its header as text only (no inference
pass over the data), its columns are mapped to the canonical raw names, and every value is
cast with ``try_cast`` so a malformed number becomes null instead of failing the job.
Columns an export lacks are null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collegeflow.sources.schemas import ADMISSIONS_EXPORT_HEADERS, ADMISSIONS_WORKING_NAMES, INPUT_SCHEMAS

# Working admissions name -> raw column name (the inverse of the raw -> working renames).
_RAW_OF_WORKING = {working: raw for raw, working in ADMISSIONS_WORKING_NAMES.items()}

# Export headers that name a canonical column of a given table directly.
EXPORT_HEADERS = {
    "college_admissions": {
        "Name": "name",
        "UnitID": "unit_id",
        **{header: _RAW_OF_WORKING[working] for header, working in ADMISSIONS_EXPORT_HEADERS.items()},
    },
    "college_data": {"_c0": "college_name", "Name": "college_name"},
}


def canonical_name(header: str) -> str:
    """Lower-case a header and turn dots and blanks into underscores (``"Room.Board"`` -> ``room_board``)."""
    return header.strip().lower().replace(".", "_").replace(" ", "_")


def read_csv_export(spark: SparkSession, path: str, table: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a headed CSV export of ``table`` into that table's canonical raw schema.

    Large files are split among tasks. An export with line breaks inside quoted fields needs the
    option ``multiLine``, and then each file is read by one task.
    """
    raw = spark.read.options(**{"header": "true", "escape": '"', **dict(options or {})}).csv(path)
    special = EXPORT_HEADERS.get(table, {})
    by_name = {}
    for header in raw.columns:
        target = special.get(header, canonical_name(header))
        by_name.setdefault(target, header)
    columns = []
    for field in INPUT_SCHEMAS[table].fields:
        source = by_name.get(field.name)
        if source is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.dataType.simpleString() == "string":
            columns.append(F.col(f"`{source}`").alias(field.name))
        else:
            columns.append(F.trim(F.col(f"`{source}`")).try_cast(field.dataType).alias(field.name))
    return raw.select(*columns)
