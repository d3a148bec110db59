"""The seven-dataset batch (run, rerun after a stop) and the streaming jobs over landed files."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from collegeflow.plans import batch
from collegeflow.plans.io_jobs import BATCH_PARAMS, merge_latest_batch, resume_batch
from collegeflow.plans.ranking_jobs import LATEST_RANKING_SQL
from collegeflow.sources import versions
from collegeflow.sources.files import read_input
from collegeflow.sources.schemas import APPLICANT_SCORES_SCHEMA, COLLEGE_ADMISSIONS_SCHEMA, SAT_BANDS, WORLD_RANKINGS_SCHEMA
from collegeflow.sources.workspace import fresh_folder
from collegeflow.streaming import jobs
from tests.conftest import data_dir, duck, rows_of, sql_rows


def _counts(df):
    return {r.dataset: r.row_count for r in df.collect()}


def test_batch_writes_seven_datasets_in_order(spark):
    out = fresh_folder(spark, "test-batch")
    counts = _counts(batch.run_batch(spark, data_dir("sf0.001"), out, "parquet", BATCH_PARAMS))
    assert set(counts) == set(batch.DATASETS)
    rec = batch.read_dataset(spark, out, "recommended").collect()
    keys = [(r.reading_25_percentile, r.writing_25_percentile, r.math_25_percentile) for r in rec]
    assert keys == sorted(keys, reverse=True)
    high = batch.read_dataset(spark, out, "high_probability").collect()
    keys = [(r.reading_75_percentile, r.writing_75_percentile, r.math_75_percentile) for r in high]
    assert keys == sorted(keys, reverse=True)
    top = batch.read_dataset(spark, out, "top_universities_per_year")
    assert top.columns == ["institution"] + [str(y) for y in range(2012, 2024)]


def _versions(spark, out):
    return {name: versions.current(spark, f"{out}/{name}")["seq"] for name in batch.DATASETS}


def test_rerun_after_stop_rewrites_only_what_is_needed(spark):
    folder, out = data_dir("sf0.001"), fresh_folder(spark, "test-restart")
    clean = _counts(batch.run_batch(spark, folder, fresh_folder(spark, "test-clean"), "parquet", BATCH_PARAMS))
    versions.commit(spark.range(2), f"{out}/state_trends", note="other inputs")
    spark.range(2).write.parquet(f"{out}/recommended/data-stopped")  # a write that never finished
    assert _counts(resume_batch(spark, folder, out)) == clean
    written = _versions(spark, out)
    assert written == {name: int(name == "state_trends") for name in batch.DATASETS}
    assert _counts(resume_batch(spark, folder, out)) == clean
    assert _versions(spark, out) == written


def test_orc_datasets_equal_the_parquet_ones(spark):
    folder = data_dir("sf0.001")
    outs = {fmt: fresh_folder(spark, f"test-{fmt}") for fmt in ("parquet", "orc")}
    for fmt, out in outs.items():
        batch.run_batch(spark, folder, out, fmt, BATCH_PARAMS).collect()
    for name in batch.DATASETS:
        a, b = (rows_of(batch.read_dataset(spark, out, name, fmt)) for fmt, out in outs.items())
        assert a == b, name


def test_interrupted_writes_leave_the_table_readable(spark, monkeypatch):
    root = fresh_folder(spark, "test-interrupted")
    versions.commit(spark.range(9), root)
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):  # while the rows are written
        versions.commit(broken, root)
    assert versions.read_version(spark, root).count() == 9
    with monkeypatch.context() as patched:  # between the rows and the record
        patched.setattr(versions, "LOG_SCHEMA", "seq long, no_such_type_here nonsense")
        with pytest.raises(Exception):
            versions.commit(spark.range(5), root)
    assert versions.read_version(spark, root).count() == 9
    versions.commit(spark.range(5), root)
    assert versions.read_version(spark, root).count() == 5


def test_applicant_table_keeps_newer_rows_whatever_arrives(spark):
    from collegeflow.plans.applicant_jobs import read_latest_submissions, upsert_submissions

    def batch_of(*rows):  # made-up submissions: id, applicant, reading score, day
        at = [datetime.datetime(2015, 10, day) for *_, day in rows]
        full = [(i, a, r, 500, 500, None, "CA", "portal", t, t) for (i, a, r, _), t in zip(rows, at)]
        return spark.createDataFrame(full, APPLICANT_SCORES_SCHEMA)

    table = fresh_folder(spark, "test-applicants")
    stored = batch_of((1, 1, 400, 10), (2, 2, 410, 10))
    newer, older = batch_of((3, 1, 450, 12)), batch_of((4, 2, 999, 3), (5, 3, 300, 1))
    for arriving in (stored, newer, older, newer, stored):
        upsert_submissions(spark, table, arriving)
    got = {r.applicant_id: r.submission_id for r in read_latest_submissions(spark, table).collect()}
    assert got == {1: 3, 2: 2, 3: 5}


def test_versioned_ranking_table_upserts_yearly_batches(spark):
    from collegeflow.plans.io_jobs import read_ranking_table, upsert_ranking_batch

    rankings = read_input(spark, data_dir("sf0.001"), "world_rankings")
    years = sorted(r[0] for r in rankings.select("year").where("year IS NOT NULL").distinct().collect())
    table = fresh_folder(spark, "test-versioned-upsert")
    for year in [years[-1], years[0], years[-1]] + years[1:-1]:
        upsert_ranking_batch(spark, table, rankings.where(F.col("year") == year))
    columns, expected = sql_rows(duck("sf0.001"), LATEST_RANKING_SQL)
    got = read_ranking_table(spark, table)
    assert got.columns == columns and rows_of(got) == expected


def test_yearly_batches_merge_to_latest_ranking(spark):
    rankings = read_input(spark, data_dir("sf0.001"), "world_rankings")
    years = sorted(r[0] for r in rankings.select("year").where("year IS NOT NULL").distinct().collect())
    stored = None
    for year in list(reversed(years)) + [years[-1], years[0]]:
        path = fresh_folder(spark, "test-upsert")
        merge_latest_batch(stored, rankings.where(F.col("year") == year)).write.parquet(path)
        stored = spark.read.parquet(path)
    columns, expected = sql_rows(duck("sf0.001"), LATEST_RANKING_SQL)
    assert stored.columns == columns and rows_of(stored) == expected


def test_streams_survive_restart(spark):
    # Made-up admissions rows split over four landed files; the job stops after two.
    rows = [(i, f"College {i % 5}.", i, 1, 1, "CA" if i % 2 else None, *([None] * 8)) for i in range(40)]
    adm = spark.createDataFrame(rows, COLLEGE_ADMISSIONS_SCHEMA).withColumn("_part", F.col("unit_id") % 4)
    landing, table, cp = fresh_folder(spark, "t-land"), fresh_folder(spark, "t-table"), fresh_folder(spark, "t-cp")
    totals, cp2 = fresh_folder(spark, "t-totals"), fresh_folder(spark, "t-cp")
    for parts in ((0, 1), (2, 3)):
        for p in parts:
            adm.where(F.col("_part") == p).drop("_part").write.mode("append").parquet(landing)
        jobs.ingest_admissions_stream(spark, landing, table, cp)
        jobs.state_totals_stream(spark, landing, totals, cp2)
    jobs.ingest_admissions_stream(spark, landing, table, cp)
    ingested = spark.read.parquet(table)
    assert ingested.count() == 40
    assert ingested.where(F.col("Name").contains(".")).count() == 0
    got = {r.state_abbreviation: r.total_applicants for r in jobs.read_state_totals_table(spark, totals).collect()}
    assert got == {"CA": sum(i for i in range(40) if i % 2), None: sum(i for i in range(40) if i % 2 == 0)}


def test_latest_ranking_stream_matches_batch(spark):
    rankings = read_input(spark, data_dir("sf0.001"), "world_rankings").withColumn(
        "_part", F.pmod(F.xxhash64("institution", "year", "world_rank"), F.lit(3))
    )
    landing, table, cp = fresh_folder(spark, "t-land"), fresh_folder(spark, "t-latest"), fresh_folder(spark, "t-cp")
    for p in range(3):
        rankings.where(F.col("_part") == p).drop("_part").write.mode("append").parquet(landing)
        jobs.latest_ranking_stream(spark, landing, table, cp)
    got = jobs.read_latest_ranking_table(spark, table)
    columns, expected = sql_rows(duck("sf0.001"), LATEST_RANKING_SQL)
    assert got.columns == columns and rows_of(got) == expected


def test_score_drops_across_batches_redeliveries_and_long_gaps(spark):
    from collegeflow.streaming import alerts

    start = datetime.datetime(2015, 1, 1, tzinfo=datetime.timezone.utc)
    # Made-up submissions: id, applicant, day, score of each section.
    first = [(1, 1, 0, 700), (2, 1, 10, 600), (3, 2, 5, 800), (4, 3, 10, 700), (4, 3, 10, 700), (5, 4, 9, None)]
    second = [(2, 1, 10, 600), (6, 1, 11, 500), (7, 2, 66, 200), (8, 3, 70, 500), (9, 4, 75, 300)]
    third = [(10, 3, 76, 400), (3, 2, 5, 800), (1, 1, 0, 700), (2, 1, 10, 600)]
    landing, table, cp = fresh_folder(spark, "t-land"), fresh_folder(spark, "t-drops"), fresh_folder(spark, "t-cp")
    for part in (first, second, third):
        rows = [(i, a, s, s, s, None, None, "web", start, start + datetime.timedelta(days=d)) for i, a, d, s in part]
        spark.createDataFrame(rows, APPLICANT_SCORES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        alerts.score_drop_stream(spark, landing, table, cp)
    found = alerts.read_alerts(spark, table).select("submission_id", "previous_submission_id", "score_drop")
    assert rows_of(found) == sorted([(2, 1, 300), (6, 2, 300), (8, 4, 600), (10, 8, 300)], key=lambda r: [str(v) for v in r])
    kept = versions.read_version(spark, f"{table}/last_submissions")
    assert {r.submission_id for r in kept.collect()} == {7, 9, 10}  # the last one of applicant 1 is too old to matter


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark):
    root, schema = fresh_folder(spark, "t-buckets"), "id long, n long"
    table = versions.BucketedTable(spark, root, "id", schema, buckets=8)
    table.replace(spark.range(100).selectExpr("id", "0L as n"), range(8), version=0, base=-1)
    before = table.folders()

    table = versions.BucketedTable(spark, root, "id", schema)
    arrived = spark.createDataFrame([(5, 1), (200, 1)], schema)
    touched = table.buckets_of(arrived)
    assert table.buckets == 8 and 1 <= len(touched) <= 2
    for _ in range(2):  # the second time as a replay after a failure
        rest = table.read(0, touched).join(arrived, "id", "left_anti")
        table.replace(rest.union(arrived), touched, version=1, base=0)
        after = table.folders()
        assert {b for b in after if after[b] != before.get(b)} == touched
        assert rows_of(table.read()) == sorted([(i, int(i == 5)) for i in range(100)] + [(200, 1)], key=lambda r: str(r[0]))
    table.replace(table.read().limit(0), touched, version=2, base=1)
    assert set(table.folders()) == set(after) - touched
    assert table.read(1).count() == 101


def test_match_counts_stream_follows_each_applicants_latest_submission(spark):
    # Made-up submissions: applicant 2 improves later, applicant 1 sends unusable scores last.
    day = datetime.datetime(2015, 10, 1)
    rows = [
        (i, applicant, score, 500, 500, None, "CA", "portal", day + datetime.timedelta(days=i), day + datetime.timedelta(days=i))
        for i, (applicant, score) in enumerate([(1, 500), (2, 300), (3, 700), (2, 600), (1, 0)])
    ]
    bands = ", ".join(f"{c} int" for c in SAT_BANDS)
    colleges = spark.createDataFrame([(1, "Elm", *[400] * 6), (2, "Ash", *[500] * 6)], f"unit_id long, Name string, {bands}")
    landing, table, cp = fresh_folder(spark, "t-land"), fresh_folder(spark, "t-counts"), fresh_folder(spark, "t-cp")
    seen = []
    for part in (rows[:3], rows[3:]):
        spark.createDataFrame(part, APPLICANT_SCORES_SCHEMA).write.mode("append").parquet(landing)
        jobs.applicant_match_counts_stream(spark, landing, colleges, table, cp)
        seen.append(rows_of(jobs.read_match_counts_table(spark, table)))
    assert seen == [[(1, 2, 2), (2, 0, 0), (3, 2, 2)], [(2, 2, 2), (3, 2, 2)]]


def test_hourly_stream_counts_late_rows_and_copies_once(spark):
    # Made-up submissions: one dated far ahead, a redelivered copy, a normal row and one arriving 60 days late.
    base = datetime.datetime(2015, 10, 1, 10, 30)
    rows = [
        (9, 9, 500, 500, 500, None, "CA", "paper", datetime.datetime(2035, 1, 1), base - datetime.timedelta(days=1)),
        (1, 1, 500, 500, 500, None, "ca", "portal", base, base),
        (1, 1, 500, 500, 500, None, "ca", "portal", base, base + datetime.timedelta(minutes=1)),
        (2, 2, 500, 500, 500, None, " CA", "paper", base + datetime.timedelta(days=15), base + datetime.timedelta(days=15)),
        (3, 3, 500, 500, 500, None, "CA", "paper", base, base + datetime.timedelta(days=60)),
    ]
    df = spark.createDataFrame(rows, APPLICANT_SCORES_SCHEMA)
    landing, table, cp = fresh_folder(spark, "t-land"), fresh_folder(spark, "t-hourly"), fresh_folder(spark, "t-cp")
    for i in range(len(rows)):
        df.where(F.col("received_at") == rows[i][9]).write.mode("append").parquet(landing)
        jobs.hourly_submissions_stream(spark, landing, table, cp)
    got = {(r.home_state, r.window_start): r.submissions for r in jobs.read_hourly_table(spark, table).collect()}
    hours = {datetime.datetime(2015, 10, 1, 10): 2, datetime.datetime(2015, 10, 16, 10): 1, datetime.datetime(2035, 1, 1): 1}
    assert got == {("CA", hour): n for hour, n in hours.items()}


def test_schemas_cover_raw_tables(spark):
    for table, schema in (("world_rankings", WORLD_RANKINGS_SCHEMA), ("college_admissions", COLLEGE_ADMISSIONS_SCHEMA)):
        raw = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        assert [f.name for f in raw.schema] == [f.name for f in schema]


def _write_csv(path, header, rows):
    import csv
    import os

    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-00000.csv"), "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out)
        writer.writerow(header)
        writer.writerows(["" if v is None else v for v in row] for row in rows)


def test_batch_from_headed_csv_exports_equals_parquet_run(spark):
    from collegeflow.sources.schemas import ADMISSIONS_EXPORT_HEADERS, ADMISSIONS_WORKING_NAMES

    folder = data_dir("sf0.001")
    exports = fresh_folder(spark, "test-exports")
    paths = {t: f"{exports}/{t}" for t in ("world_rankings", "college_admissions", "college_data")}
    rankings = spark.read.parquet(f"{folder}/world_rankings.parquet")
    _write_csv(paths["world_rankings"], rankings.columns, rankings.collect())
    # Admissions exports use spreadsheet headers; the college file has a blank first header.
    working_to_export = {w: h for h, w in ADMISSIONS_EXPORT_HEADERS.items()}
    adm = spark.read.parquet(f"{folder}/college_admissions.parquet")
    adm_header = ["UnitID", "Name"] + [working_to_export[ADMISSIONS_WORKING_NAMES[c]] for c in adm.columns[2:]]
    _write_csv(paths["college_admissions"], adm_header, adm.collect())
    col = spark.read.parquet(f"{folder}/college_data.parquet")
    dotted = {"f_undergrad": "F.Undergrad", "p_undergrad": "P.Undergrad", "room_board": "Room.Board",
              "s_f_ratio": "S.F.Ratio", "perc_alumni": "perc.alumni", "grad_rate": "Grad.Rate"}
    col_header = [""] + [dotted.get(c, c.capitalize()) for c in col.columns[1:]]
    _write_csv(paths["college_data"], col_header, col.collect())

    from_parquet = fresh_folder(spark, "test-batch-parquet")
    from_csv = fresh_folder(spark, "test-batch-csv")
    batch.run_batch(spark, folder, from_parquet, "parquet", BATCH_PARAMS).collect()
    batch.run_batch(spark, exports, from_csv, "parquet", BATCH_PARAMS, "csv", paths).collect()
    for name in batch.DATASETS:
        a = batch.read_dataset(spark, from_parquet, name)
        b = batch.read_dataset(spark, from_csv, name)
        assert a.columns == b.columns and a.dtypes == b.dtypes, name
        assert rows_of(a) == rows_of(b), name


def test_streams_leave_the_callers_settings_alone(spark):
    from collegeflow.streaming.jobs import stream_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    session = stream_session(spark, state_partitions=3)
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert session.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
