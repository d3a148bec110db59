"""The shared work folder: where jobs put intermediate tables, outputs and stream checkpoints.

On a cluster every executor must see the same folder, so jobs take it from the session's
``spark.checkpoint.dir`` (the folder the cluster names for reliable checkpoints). Only a
local-mode session without that setting gets a private temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from collegeflow.sources import versions


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder, which is also
    installed as its checkpoint folder. Any other session without it is a configuration error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="collegeflow-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/collegeflow/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Unlike caching, the checkpoint survives the loss of the executors that computed it, so
    later stages never have to replay the plan that produced it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the work area and return the rows read from it.

    Computes the plan once, unlike :func:`cut_lineage`, and suits steps that are repeated many times.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(spark: SparkSession, name: str) -> str:
    """The stable location of a maintained table ``name`` under the shared folder."""
    return f"{shared_root(spark)}/collegeflow/tables/{name}"


def publish_table(df: DataFrame, path: str, key: str | None = None, file_format: str = "parquet") -> DataFrame:
    """Replace the rows of the table at ``path`` with ``df`` and return them as read back.

    The table is versioned (:mod:`collegeflow.sources.versions`): readers see the old rows until all
    new ones are written.

    With ``key``, rows are hash-partitioned and sorted by that column before writing, so each
    key lives in one file and readers can look keys up with min/max statistics.
    """
    if key is not None:
        df = df.repartition(key).sortWithinPartitions(key)
    versions.commit(df, path, file_format=file_format)
    return versions.read_version(df.sparkSession, path, file_format=file_format)
