"""Structured Streaming jobs over files landing in a folder.

Each job reads new files from ``landing_dir`` with the table's declared schema, keeps its
progress in ``checkpoint_dir`` and processes everything available before stopping
(``availableNow``), so it can run on a schedule and resume where it stopped. By default a
micro-batch takes every file available; ``files_per_batch`` bounds it when a backlog would
not fit one batch. Rerunning a job
after a crash or a stop neither loses nor repeats rows: the file source and the sinks commit
through the checkpoint, and ``foreachBatch`` merges go through versioned tables
(:mod:`collegeflow.sources.versions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collegeflow.functions.text import normalise_state
from collegeflow.operators.applicants import utc_day, utc_hour
from collegeflow.operators.matching import applicant_match_counts, merge_submissions, scored_applicants
from collegeflow.operators.ranking import latest_ranking
from collegeflow.operators.trends import prepare_admissions, state_totals
from collegeflow.sources import versions
from collegeflow.sources.schemas import APPLICANT_SCORES_SCHEMA, INPUT_SCHEMAS

LATEST_RANKING_SCHEMA = "institution string, year int, world_rank int, national_rank int, country string"
MATCH_COUNTS_SCHEMA = "applicant_id long, recommended_count long, high_probability_count long"
ACCEPTED_SCHEMA = "submission_id long, home_state string, day date, window_start timestamp"
STATE_TOTALS_SCHEMA = "state_abbreviation string, total_applicants long, total_admissions long"
#: Hash buckets of a new maintained table. Choose them so that one is a few files' worth of rows: the
#: more there are, the less a small micro-batch rewrites of a large table.
BUCKETS = 64


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for one stream: the caller's settings, with its own state partition count.

    Stateful operators keep ``spark.sql.shuffle.partitions`` state partitions for the life of
    a checkpoint. The stream gets a separate session (same cluster, copied SQL settings) whose
    partition count defaults to the cluster's parallelism, so the caller's session is left
    untouched and a small stream does not pay for hundreds of state partitions per batch.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return session


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """A stream of the rows of ``table`` from Parquet files landing in ``landing_dir``.

    The stream belongs to its own session (see :func:`stream_session`).
    """
    reader = stream_session(spark, state_partitions).readStream.schema(INPUT_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_admissions_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Append each new admissions file once to ``table_dir``, renamed and with names cleaned.

    The file sink records committed files in its own log, so a restart never duplicates rows
    and readers only see committed files.
    """
    rows = prepare_admissions(read_landing(spark, landing_dir, "college_admissions", files_per_batch, state_partitions))
    _run(
        rows.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )


def state_totals_stream(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Keep per-state applicant and admission totals current in a versioned table.

    A streaming aggregation holds one running total per state in the checkpointed state
    store; after every micro-batch the complete (small) totals table is published as a new
    version, so readers see either the previous totals or the new ones.
    """
    rows = read_landing(spark, landing_dir, "college_admissions", files_per_batch, state_partitions)
    totals = state_totals(prepare_admissions(rows))

    def publish(batch: DataFrame, batch_id: int) -> None:
        versions.commit(batch, table_root, batch_id, batch_id - 1)

    _run(totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir))


def read_state_totals_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current totals published by :func:`state_totals_stream`."""
    return versions.read_version(spark, table_root, schema=STATE_TOTALS_SCHEMA)


def _latest_table(spark: SparkSession, table_root: str, buckets: int = BUCKETS) -> versions.BucketedTable:
    return versions.BucketedTable(spark, table_root, "institution", LATEST_RANKING_SCHEMA, buckets)


def latest_ranking_stream(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    buckets: int = BUCKETS,
) -> None:
    """Maintain each institution's latest-year ranking rows as ranking rows arrive.

    Each micro-batch is reduced to its own latest rows and merged with the stored ones. Only the
    buckets of its institutions are read and written again, and the table stays as large as the
    latest ranking rather than the stream.
    """
    stream = read_landing(spark, landing_dir, "world_rankings", files_per_batch, state_partitions)

    def merge(batch: DataFrame, batch_id: int) -> None:
        base, table = versions.base_version(spark, table_root, batch_id), _latest_table(spark, table_root, buckets)
        arrived = latest_ranking(batch).persist()
        try:
            touched = table.buckets_of(arrived)
            merged = latest_ranking(table.read(base, touched).unionByName(arrived))
            table.replace(merged, touched, batch_id, base)
        finally:
            arrived.unpersist()

    _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir))


def read_latest_ranking_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current latest-ranking table maintained by :func:`latest_ranking_stream`."""
    return _latest_table(spark, table_root).read()


def _applicant_tables(
    spark: SparkSession, table_root: str, buckets: int = BUCKETS
) -> tuple[versions.BucketedTable, versions.BucketedTable]:
    """The latest submission and the match counts of every applicant."""
    return (
        versions.BucketedTable(spark, f"{table_root}/latest_submissions", "applicant_id", APPLICANT_SCORES_SCHEMA, buckets),
        versions.BucketedTable(spark, f"{table_root}/match_counts", "applicant_id", MATCH_COUNTS_SCHEMA, buckets),
    )


def applicant_match_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    colleges: DataFrame,
    table_root: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    buckets: int = BUCKETS,
) -> None:
    """Keep per-applicant recommended and high-probability counts current as submissions arrive.

    Two versioned tables are maintained: each applicant's latest submission, and the counts.
    A micro-batch merges its submissions into the first, then recounts only the applicants it
    touched against the static colleges and replaces their rows in the second. Both read and write
    only the buckets of these applicants. An applicant whose latest submission has unusable scores
    loses its row.
    """
    stream = read_landing(spark, landing_dir, "applicant_scores", files_per_batch, state_partitions)

    def merge(batch: DataFrame, batch_id: int) -> None:
        submissions, counts = _applicant_tables(spark, table_root, buckets)
        base = versions.base_version(spark, counts.root, batch_id)
        batch = batch.persist()
        try:
            applicants = batch.select("applicant_id").distinct()
            touched = submissions.buckets_of(applicants)
            merged = merge_submissions(submissions.read(base, touched), batch)
            submissions.replace(merged, touched, batch_id, base)
            fresh = submissions.read(batch_id, touched).join(applicants, "applicant_id", "left_semi")
            recounted = applicant_match_counts(scored_applicants(fresh), colleges).select(
                "applicant_id", "recommended_count", "high_probability_count"
            )
            touched = counts.buckets_of(applicants)
            others = counts.read(base, touched).join(applicants, "applicant_id", "left_anti")
            counts.replace(others.unionByName(recounted), touched, batch_id, base)
        finally:
            batch.unpersist()

    _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir))


def read_match_counts_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current per-applicant counts maintained by :func:`applicant_match_counts_stream`."""
    return _applicant_tables(spark, table_root)[1].read()


def hourly_submissions_stream(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Keep the distinct submissions behind the hourly counts, however late a row arrives.

    Each micro-batch appends the submissions that no earlier batch had. Copies of a submission
    share ``submitted_at``, so a batch is compared only with stored rows of the days it contains
    (files are sorted by day, and Parquet statistics skip the others). A replayed batch replaces its own rows.
    """
    stream = read_landing(spark, landing_dir, "applicant_scores", files_per_batch, state_partitions)

    def accept(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.dropDuplicates(["submission_id"]).select(
            "submission_id",
            normalise_state("home_state").alias("home_state"),
            utc_day("submitted_at").alias("day"),
            utc_hour("submitted_at").alias("window_start"),
        )
        arrived = arrived.persist()
        try:
            span = arrived.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
            known = versions.read_parts(spark, table_root, ACCEPTED_SCHEMA, before=batch_id)
            known = known.where(F.col("day").between(span["first"], span["last"]))
            days = arrived.select("day").distinct()
            known = known.join(days, "day", "left_semi").select("submission_id")
            new = arrived.join(known, "submission_id", "left_anti").select("submission_id", "home_state", "day", "window_start")
            versions.commit(new.repartitionByRange("day").sortWithinPartitions("day"), table_root, batch_id)
        finally:
            arrived.unpersist()

    _run(stream.writeStream.foreachBatch(accept).option("checkpointLocation", checkpoint_dir))


def read_hourly_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Submissions per home state and UTC hour, from the rows kept by :func:`hourly_submissions_stream`."""
    accepted = versions.read_parts(spark, table_root, ACCEPTED_SCHEMA)
    return accepted.groupBy("home_state", "window_start").agg(F.count("*").alias("submissions"))
