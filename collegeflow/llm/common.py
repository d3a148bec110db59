"""Helpers shared by the corpus operators: table access, materialised steps, connected components."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collegeflow.sources.workspace import fresh_folder

#: ASCII white space; everything between two of these characters is a word.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of ``data_dir``, stored as ``<table>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def reserves(*names: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """For operators on ``docs`` that add columns called ``names`` on the way: input columns of these names come back unchanged."""

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            longest = "_" * max(map(len, docs.columns))
            aside = {c: f"{longest}{c}" for c in docs.columns if c.lower() in names}
            return operator(docs.withColumnsRenamed(aside), *args, **options).withColumnsRenamed({new: c for c, new in aside.items()})

        return run

    return decorate


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared work area and return the rows read from it.

    Later steps then neither recompute the plan nor depend on the executors that ran it.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node named in ``links(a long, b long)``.

    Alternates two contractions until nothing changes: every node passes its smallest neighbour
    to its larger neighbours, then to its smaller ones. The links shrink to stars around the
    smallest node of each component after a number of turns that grows with the logarithm of
    the component's diameter. Only minima are aggregated, so no task gathers a component.

    Returns ``node``, ``component``; nodes without a link to another node are left out.
    """
    edges = materialise(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        larger = both.join(least, "node").where("other > node").select(F.col("other").alias("hi"), F.col("root").alias("lo"))
        larger = larger.distinct()
        root = larger.groupBy("hi").agg(F.min("lo").alias("root"))
        smaller = (
            larger.join(root, "hi")
            .select(F.explode(F.array(F.struct("lo", "root"), F.struct(F.col("hi").alias("lo"), "root"))).alias("e"))
            .select(F.col("e.lo").alias("hi"), F.col("e.root").alias("lo"))
            .where("hi <> lo")
            .distinct()
        )
        edges = materialise(smaller, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "component")
        state = now
