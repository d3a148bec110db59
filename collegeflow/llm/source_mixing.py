"""Mix sources to target weights by systematic sampling.

Every source gets a share of the mixture by weight. Its documents stand in a line, each taking up
its expected number of copies; one random offset is added, and a document is emitted once for
every integer boundary inside its stretch. The line is ordered by document size, so that the copies
drawn stay close to the target in words as well.

A hot source is no single task: documents are numbered within small groups (source, size class,
salt), and only the group counts are summed up per source.

Defined cases: a null text has size 0; null is a source of its own, the last one; rows that repeat
a ``doc_id`` are separate documents here; an empty table gives an empty mixture.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collegeflow.llm.common import WORD, materialise, read_table, reserves

WEIGHTS = (3, 1, 2)
TOTAL = 1.5
MOST_COPIES = 2.0
SALTS = 64


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL, most: float = MOST_COPIES
) -> DataFrame:
    """Target words per source, from ``source`` and ``source_size``.

    Sources in code-point order take the weights in turn and share ``total`` times all words. No
    target exceeds ``most`` times its source; the excess goes to the other sources by weight.
    That is ``least(cap, level * weight)`` for one common level, found over sources ordered by
    how early they reach their cap.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    words = F.sum("source_size").over(everything) * F.lit(float(total))
    levels = capped.withColumn("level", (words - before) / rest)
    return levels.select(
        "source", "source_size", F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target")
    )


def sample_copies(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total: float = TOTAL,
    most: float = MOST_COPIES,
    seed: int = 42,
) -> DataFrame:
    """How often the mixture takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words wanted of
    the source) and ``copies``.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = materialise(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    sized = sized.withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * 4).cast("int")).withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SALTS)).cast("int")
    )
    key = ["source", "size_class", "salt"]
    counts = sized.groupBy(key).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(
        counts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total, most
    ).withColumnRenamed("source", "s")
    earlier = Window.partitionBy("source").orderBy("size_class", "salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = (
        counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("s")))
        .select(*[F.col(c).alias(f"g_{c}") for c in key], "before", "source_size", "target")
    )
    place = F.row_number().over(Window.partitionBy(key).orderBy("size", "doc_id"))
    same = [F.col(c).eqNullSafe(F.col(f"g_{c}")) for c in key]
    placed = sized.withColumn("place", place).join(groups, same).withColumn("place", F.col("before") + F.col("place"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.lit(random.Random(seed).random())
    copies = F.floor(F.col("place") * rate + offset) - F.floor((F.col("place") - 1) * rate + offset)
    return placed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


@reserves("_doc_id", "_copies")
def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: every document as many times as it is taken, numbered by ``copy``.

    Where rows repeat a ``doc_id``, each gets the largest number of copies drawn for it. A
    ``copy`` column of the input is replaced.
    """
    drawn = sample_copies(docs, **options).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    drawn = drawn.withColumnRenamed("doc_id", "_doc_id")
    taken = docs.drop("copy").join(drawn, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies", "_doc_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mixture takes of each of the ``documents``, repeats counted."""
    drawn = sample_copies(read_table(spark, data_dir, "documents"))
    return drawn.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )
