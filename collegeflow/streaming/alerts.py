"""Alerts on submissions that fall far below the applicant's previous one, raised while they stream in.

A table keeps one row for each applicant: their last submission. It is forgotten once no later submission can
follow it within ``within_days``. A micro-batch is joined to these rows in one pass over its applicants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collegeflow.operators.matching import APPLICANT_SCORE_COLUMNS, SAT_MAX, SAT_MIN, SECTIONS
from collegeflow.sources import versions
from collegeflow.streaming.jobs import _run, read_landing

ALERT_SCHEMA = "submission_id long, applicant_id long, received_at timestamp, previous_submission_id long, score_drop int"
LAST_SCHEMA = "applicant_id long, at long, submission_id long, total int"
DAY_MICROS = 86_400_000_000
#: How much later than newer submissions of other applicants a submission may arrive.
LATE_MICROS = DAY_MICROS


def score_totals(submissions: DataFrame) -> DataFrame:
    """The time in microseconds and the total of each submission; those with a missing or impossible score are passed over."""
    scores = [F.col(APPLICANT_SCORE_COLUMNS[s]) for s in SECTIONS]
    usable = [s.between(SAT_MIN, SAT_MAX) for s in scores]
    total = sum(scores[1:], scores[0]).alias("total")
    return submissions.where(usable[0] & usable[1] & usable[2]).select("applicant_id", F.unix_micros("received_at").alias("at"), "submission_id", total)


def score_drops(last: DataFrame, arrived: DataFrame, within_days: int = 60, least_drop: int = 200) -> DataFrame:
    """Arrived submissions whose total is at least ``least_drop`` below that of the one before.

    The one before is the applicant's last by time, then ``submission_id``, and counts if it was received
    at most ``within_days`` earlier. ``last`` holds each applicant's last submission of earlier batches; what
    does not come after it was delivered before, and repeated rows count once.
    """
    both = last.withColumn("known", F.lit(True)).unionByName(arrived.withColumn("known", F.lit(False)))
    place = F.struct("at", "submission_id")
    applicant = Window.partitionBy("applicant_id")
    before = lambda column: F.lag(column).over(applicant.orderBy("at", "submission_id"))
    followed = both.select(
        "*",
        F.max(F.when(F.col("known"), place)).over(applicant).alias("seen"),
        before("at").alias("previous_at"),
        before("submission_id").alias("previous_submission_id"),
        (before("total") - F.col("total")).alias("score_drop"),
    )
    new = ~F.col("known") & (F.col("seen").isNull() | (place > F.col("seen"))) & (F.col("submission_id") != F.col("previous_submission_id"))
    near = F.col("at") - F.col("previous_at") <= within_days * DAY_MICROS
    return followed.where(new & near & (F.col("score_drop") >= least_drop)).select(
        "submission_id", "applicant_id", F.timestamp_micros("at").alias("received_at"), "previous_submission_id", "score_drop"
    )


def score_drop_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    within_days: int = 60,
    least_drop: int = 200,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Add the alerts for newly landed submissions to the table in ``table_dir``.

    Rows must arrive in the order of ``received_at``; those of one instant arrive together. A batch that is
    replayed after a stop starts from the same last submissions and replaces its own alerts, so none is lost or repeated.
    """
    stream = read_landing(spark, landing_dir, "applicant_scores", files_per_batch, state_partitions)
    kept = f"{table_dir}/last_submissions"

    def compare(batch: DataFrame, batch_id: int) -> None:
        base = versions.base_version(spark, kept, batch_id)
        last, arrived = versions.read_version(spark, kept, base, LAST_SCHEMA), score_totals(batch)
        newest = last.agg(F.max("at")).first()[0]
        if newest is not None:
            arrived = arrived.where(F.col("at") >= newest - LATE_MICROS)
            last = last.where(F.col("at") >= newest - LATE_MICROS - within_days * DAY_MICROS)
        versions.commit(score_drops(last, arrived, within_days, least_drop), f"{table_dir}/alerts", batch_id)
        latest = last.unionByName(arrived).groupBy("applicant_id").agg(F.max(F.struct("at", "submission_id", "total")).alias("latest"))
        versions.commit(latest.select("applicant_id", "latest.*"), kept, batch_id, base)

    _run(stream.writeStream.foreachBatch(compare).option("checkpointLocation", checkpoint_dir))


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The alerts written by :func:`score_drop_stream`."""
    return versions.read_parts(spark, f"{table_dir}/alerts", ALERT_SCHEMA)
