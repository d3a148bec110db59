"""Readers, writers and exchange formats: names, types, values and replacement of targets."""

from __future__ import annotations

import datetime

import pytest

from collegeflow.plans.io_jobs import (
    CSV_EXCHANGE_OPTIONS,
    CSV_EXCHANGE_READ_OPTIONS,
    archive_table,
    exchange_round_trip,
)
from collegeflow.sources.files import read_source, write_exchange, write_sink
from collegeflow.sources.schemas import COLLEGE_ADMISSIONS_SCHEMA
from collegeflow.sources.workspace import fresh_folder


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_csv_header_on_and_off(spark):
    folder = fresh_folder(spark, "test-csv")
    lines = ["port,depth_m,open", "Vik,12,yes", "Oban,7,no"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(folder)
    plain, headed = read_source(spark, folder, "csv"), read_source(spark, folder, "csv", {"header": "true"})
    assert plain.columns == ["_c0", "_c1", "_c2"] and plain.count() == 3
    assert headed.dtypes == [("port", "string"), ("depth_m", "string"), ("open", "string")] and headed.count() == 2


def test_csv_options_default_to_none(spark):
    folder = fresh_folder(spark, "test-csv-none")
    spark.createDataFrame([("a;b",)], "value string").write.text(folder)
    assert read_source(spark, folder, "csv", None).columns == ["_c0"]
    assert read_source(spark, folder, "csv", {"delimiter": ";"}).columns == ["_c0", "_c1"]


@pytest.mark.parametrize("fmt", ["txt", "json", "Parquet"])
def test_unsupported_formats_raise(spark, fmt):
    df = spark.range(1)
    with pytest.raises(ValueError):
        read_source(spark, "/nonexistent", fmt)
    with pytest.raises(ValueError):
        write_sink(df, "/nonexistent", fmt)


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_sink_round_trip_and_overwrite(spark, fmt):
    folder = fresh_folder(spark, f"test-{fmt}")
    write_sink(spark.range(5).selectExpr("id", "id * 2.5 AS half"), folder, fmt)
    write_sink(spark.range(2).selectExpr("id", "cast(id AS string) AS text"), folder, fmt)
    back = read_source(spark, folder, fmt)
    assert back.dtypes == [("id", "bigint"), ("text", "string")]
    assert _multiset(back) == [(0, "0"), (1, "1")]


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_archive_replaces_its_rows(spark, fmt):
    folder = fresh_folder(spark, f"test-archive-{fmt}")
    archive_table(spark.range(9), folder, fmt)
    assert archive_table(spark.range(3), folder, fmt).count() == 3


def test_avro_round_trip_keeps_types_and_text(spark):
    rows = [(1, " A, \"b\" ", 1.5, datetime.date(2020, 1, 2)), (None, None, None, None), (3, "Ünï", float("inf"), None)]
    df = spark.createDataFrame(rows, "i int, s string, d double, day date")
    back = exchange_round_trip(df, fresh_folder(spark, "test-avro"), "avro")
    assert back.dtypes == df.dtypes
    assert _multiset(back) == _multiset(df)


def test_csv_exchange_keeps_odd_text(spark):
    # Made-up admissions rows whose names carry blanks, commas, quotes, line breaks and empty text.
    names = ["  Padded College  ", 'The "Quoted", College', "Two\nLines", "", None, "Back\\slash \"q\""]
    rows = [(i, n, i, i, i, "ca ", *([None] * 8)) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, COLLEGE_ADMISSIONS_SCHEMA)
    back = exchange_round_trip(
        df,
        fresh_folder(spark, "test-csv-exchange"),
        "csv",
        CSV_EXCHANGE_OPTIONS,
        COLLEGE_ADMISSIONS_SCHEMA,
        CSV_EXCHANGE_READ_OPTIONS,
    )
    assert back.schema == COLLEGE_ADMISSIONS_SCHEMA
    assert _multiset(back) == _multiset(df)


def test_exchange_rejects_unknown_format(spark):
    with pytest.raises(ValueError):
        write_exchange(spark.range(1), "/nonexistent", "xml")


def test_publish_table_replaces_previous_rows(spark):
    from collegeflow.sources.workspace import publish_table

    path = fresh_folder(spark, "test-publish")
    publish_table(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), path, key="k")
    back = publish_table(spark.createDataFrame([(3, "c")], "k long, v string"), path, key="k")
    assert [tuple(r) for r in back.collect()] == [(3, "c")]


def test_export_headers_map_to_raw_names():
    from collegeflow.sources.exports import EXPORT_HEADERS, canonical_name

    assert canonical_name("Room.Board") == "room_board"
    assert canonical_name(" F.Undergrad ") == "f_undergrad"
    assert canonical_name("Grad.Rate") == "grad_rate"
    assert EXPORT_HEADERS["college_admissions"]["SAT Math 25th percentile score"] == "sat_math_25"
    assert EXPORT_HEADERS["college_admissions"]["Applicants total"] == "applicants_total"
    assert EXPORT_HEADERS["college_data"]["_c0"] == "college_name"


def test_csv_export_casts_malformed_numbers_to_null(spark):
    from collegeflow.sources.exports import read_csv_export

    path = fresh_folder(spark, "test-export-cast")
    # Made-up ranking export with a malformed rank and a missing year.
    lines = ["world_rank,institution,country,national_rank,score,year", "1,Alpha U,Nowhere,1,99.5,2020", "x2,Beta U,Nowhere,2,,"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    rows = read_csv_export(spark, path, "world_rankings").orderBy("institution").collect()
    assert [(r.world_rank, r.institution, r.score, r.year, r.patents) for r in rows] == [
        (1, "Alpha U", 99.5, 2020, None),
        (None, "Beta U", None, None, None),
    ]


def test_csv_export_with_line_breaks_needs_the_option(spark):
    from collegeflow.sources.exports import read_csv_export

    path = fresh_folder(spark, "test-export-lines")
    # A made-up export with a line break inside a quoted name.
    text = 'institution,year\n"North\nCampus",2019\nSouth,2020'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    whole = read_csv_export(spark, path, "world_rankings", {"multiLine": "true"})
    assert {(r.institution, r.year) for r in whole.collect()} == {("North\nCampus", 2019), ("South", 2020)}
    assert read_csv_export(spark, path, "world_rankings").count() == 3
