"""Tables that are replaced or extended without ever being half-written for their readers.

Every write goes to a new folder. Once it is complete, one small record naming it is appended to the
table's log, and readers follow the newest record. Nothing that a reader may use is overwritten or
deleted: a write that stops part-way, before or after its data is complete, leaves the table as it
was, and running it again adds a complete version.

A version may carry the number of the batch it applies and the version it was built on, so that a
batch that is replayed after a failure starts from the same rows again.

A large table that is changed key by key can be split into buckets by the hash of its key. A version
then writes only the buckets it changes and names the folders that hold the others.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "_versions"
LOG_SCHEMA = "seq long, version long, base long, folder string, note string"


def log(spark: SparkSession, root: str) -> DataFrame | None:
    """The table's records, or None if it has none yet."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/{LOG}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current(spark: SparkSession, root: str) -> Row | None:
    """The newest record."""
    records = log(spark, root)
    return None if records is None else records.orderBy(F.desc("seq")).first()


def base_version(spark: SparkSession, root: str, batch_id: int) -> int:
    """The version that batch ``batch_id`` builds on (-1: the empty table), also when it is replayed."""
    newest = current(spark, root)
    if newest is None:
        return -1
    return newest["base"] if newest["version"] >= batch_id else newest["version"]


def commit(
    rows: DataFrame,
    root: str,
    version: int | None = None,
    base: int = -1,
    file_format: str = "parquet",
    note: str | None = None,
) -> None:
    """Write ``rows`` to a new folder, then make it the current version."""
    spark = rows.sparkSession
    folder = f"data-{uuid.uuid4().hex}"
    rows.write.format(file_format).save(f"{root}/{folder}")
    _append_record(spark, root, version, base, folder, note)


def _append_record(spark: SparkSession, root: str, version: int | None, base: int, folder: str, note: str | None) -> None:
    newest = current(spark, root)
    seq = 0 if newest is None else newest["seq"] + 1
    record = [(seq, seq if version is None else version, base, folder, note)]
    spark.createDataFrame(record, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{LOG}")


def _record(spark: SparkSession, root: str, version: int | None) -> Row | None:
    """The newest record of a version, by default of the current one."""
    newest = current(spark, root)
    if newest is not None and version is not None and version != newest["version"]:
        newest = log(spark, root).where(F.col("version") == version).orderBy(F.desc("seq")).first()
    return newest


def _read(spark: SparkSession, folders: list[str], schema: str | StructType | None, file_format: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.format(file_format).load(folders)


def read_version(
    spark: SparkSession,
    root: str,
    version: int | None = None,
    schema: str | StructType | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Rows of a version, by default the current one; an empty table with ``schema`` if there is none."""
    newest = _record(spark, root, version)
    return _read(spark, [] if newest is None else [f"{root}/{newest['folder']}"], schema, file_format)


def read_parts(spark: SparkSession, root: str, schema: str | StructType, before: int | None = None) -> DataFrame:
    """Rows of a table whose versions are parts: all of them, or those of batches ``before`` a batch.

    Of a batch that was written twice, only the later part counts.
    """
    records = log(spark, root)
    if records is None:
        return _read(spark, [], schema, "parquet")
    if before is not None:
        records = records.where(F.col("version") < before)
    last = records.groupBy("version").agg(F.max_by("folder", "seq").alias("folder")).collect()  # one row per batch
    return _read(spark, [f"{root}/{r['folder']}" for r in last], schema, "parquet")


class BucketedTable:
    """A versioned table in buckets by the hash of ``key``; their number is fixed by the first version."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str | StructType, buckets: int = 64) -> None:
        self.spark, self.root, self.key, self.schema = spark, root, key, schema
        newest = current(spark, root)
        self.buckets = buckets if newest is None else json.loads(newest["note"])["buckets"]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """The buckets that the keys of ``rows`` fall into."""
        return {r[0] for r in rows.select(self._bucket()).distinct().collect()}  # at most one row per bucket

    def folders(self, version: int | None = None) -> dict[int, str]:
        """Where each bucket with rows is stored."""
        record = _record(self.spark, self.root, version)
        stored = {} if record is None else json.loads(record["note"])["folders"]
        return {int(bucket): folder for bucket, folder in stored.items()}

    def read(self, version: int | None = None, buckets: Collection[int] | None = None) -> DataFrame:
        """The table's rows, or those of some ``buckets``."""
        wanted = [f"{self.root}/{f}/bucket={b}" for b, f in self.folders(version).items() if buckets is None or b in buckets]
        return _read(self.spark, wanted, self.schema, "parquet")

    def replace(self, rows: DataFrame, buckets: Collection[int], version: int, base: int) -> None:
        """Make ``rows`` the content of ``buckets``; the others stay as they are in version ``base``."""
        folder = f"data-{uuid.uuid4().hex}"
        placed = rows.withColumn("bucket", self._bucket()).hint("rebalance", F.col("bucket"))
        placed.write.partitionBy("bucket").parquet(f"{self.root}/{folder}")
        written = self.spark.read.schema("bucket int").parquet(f"{self.root}/{folder}").distinct().collect()
        kept = {b: f for b, f in self.folders(base).items() if b not in buckets}
        note = json.dumps({"buckets": self.buckets, "folders": kept | {r["bucket"]: folder for r in written}})
        _append_record(self.spark, self.root, version, base, folder, note)
