"""File readers and writers.

Readers accept CSV, Parquet, ORC and Avro; writers produce Parquet or ORC. Format names are
case-sensitive and anything else raises ``ValueError``. Options are forwarded for every format,
so Spark options such as ``delimiter`` or ``nullValue`` work as documented.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from collegeflow.sources.schemas import INPUT_SCHEMAS

# Avro ships inside Spark's own jars but is only registered under its class name when the
# external spark-avro package is not on the classpath.
AVRO_PROVIDER = "org.apache.spark.sql.avro.AvroFileFormat"

READ_FORMATS = ("csv", "parquet", "orc", "avro")
WRITE_FORMATS = ("parquet", "orc")


def _provider(file_format: str) -> str:
    return AVRO_PROVIDER if file_format == "avro" else file_format


def read_source(
    spark: SparkSession,
    path: str,
    file_format: str,
    options: Mapping[str, str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read ``path`` as ``file_format`` with optional reader options and a declared schema.

    A declared schema avoids the extra inference pass over CSV and makes types independent of
    the file's content.
    """
    if file_format not in READ_FORMATS:
        raise ValueError(f"unsupported input format {file_format!r}; expected one of {READ_FORMATS}")
    reader = spark.read.format(_provider(file_format)).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_sink(
    df: DataFrame, path: str, file_format: str = "parquet", options: Mapping[str, str] | None = None
) -> None:
    """Write ``df`` to ``path`` as Parquet or ORC, replacing whatever the target held."""
    if file_format not in WRITE_FORMATS:
        raise ValueError(f"unsupported output format {file_format!r}; expected one of {WRITE_FORMATS}")
    df.write.mode("overwrite").format(file_format).options(**dict(options or {})).save(path)


def write_exchange(df: DataFrame, path: str, file_format: str, options: Mapping[str, str] | None = None) -> None:
    """Write ``df`` for exchange with another system (CSV with header, Avro, ...), replacing the target."""
    if file_format not in READ_FORMATS:
        raise ValueError(f"unsupported exchange format {file_format!r}; expected one of {READ_FORMATS}")
    df.write.mode("overwrite").format(_provider(file_format)).options(**dict(options or {})).save(path)


def input_path(data_dir: str, table: str) -> str:
    """Location of one raw input table inside an input folder (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the raw inputs from ``data_dir`` with its declared schema."""
    return read_source(spark, input_path(data_dir, table), "parquet", schema=INPUT_SCHEMAS[table])
