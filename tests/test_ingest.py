"""The daily job and its parts on small uploads built here: CSV edge cases,
binding, stamping, failures and safe replacement."""

from __future__ import annotations

import re
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.contract import VIDEO_ADS
from feedline.functions.dates import base_name, date_key_from_name, parse_date_key
from feedline.operators.conform import conform, fill_missing_columns, project_contract, stamp
from feedline.plans.ingest import ingest_daily_run, validate_date_key
from feedline.session import run_time_text
from feedline.sources import drops
from feedline.sources.drops import UPLOAD_COLUMNS
from tests.conftest import data

SMALL = T.StructType(
    [
        T.StructField("a", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("b", T.StringType()),
        T.StructField("d", T.DoubleType()),
    ]
)
T0 = datetime(2024, 1, 2, 3, 0, tzinfo=timezone.utc)


def uploads(spark, rows):
    """Upload rows ``(file_id, bucket, key, content)``, made up for the test."""
    data = [(fid, bucket, key, T0, len(text.encode()), text) for fid, bucket, key, text in rows]
    return spark.createDataFrame(data, "file_id bigint, bucket string, object_key string, uploaded_at timestamp, size_bytes bigint, content string")


def parse(spark, text, contract=SMALL, bind="position"):
    parsed = drops.parse_uploads(uploads(spark, [(1, "b", "k", text)]).select(*UPLOAD_COLUMNS), contract)
    recs = drops.explode_records(parsed, keep=["file_id"])
    cols = drops.bind_by_position(recs, contract) if bind == "position" else drops.bind_by_name(recs, contract)
    return [tuple(r)[1:] for r in recs.select("record_no", *cols).orderBy("record_no").collect()]


# Made-up CSV texts with the edge cases a drop may hold (bad numbers, quoting,
# blank lines, repeated or missing headers): (content, by position, by name).
CASES = [
    ("b,n,a,d\nB,1,A,2\n", [("B", 1, "A", 2.0)], [("A", 1, "B", 2.0)]),
    ("a,b,d\nA,B,2\n", [("A", None, "2", None)], [("A", None, "B", 2.0)]),
    ("a,n\nA,1\n", [("A", 1, None, None)], [("A", 1, None, None)]),
    ("a,n,b,d,x\nA,1,B,2,X\n", [("A", 1, "B", 2.0)], [("A", 1, "B", 2.0)]),
    ("a,n\nA,abc\nA,12.0\nA,\"1,000\"\nA, 7\nA,9223372036854775808\n", [("A", None, None, None)] * 5, None),
    ("a,n\nA,-5\nA,+3\n", [("A", -5, None, None), ("A", 3, None, None)], None),
    ("a,n,b,d\nA,1,B,Inf\nA,1,B,1e3\nA,1,B, 2.5\n", [("A", 1, "B", float("inf")), ("A", 1, "B", 1000.0), ("A", 1, "B", 2.5)], None),
    ("a,n,b,d\n,,\"\",\n", [(None, None, None, None)], None),
    ("a,n,b,d\nNULL,1,B,2\n", [("NULL", 1, "B", 2.0)], None),
    ("a,n,b,d\nA,1,B,2\n\nC,2,D,3\n", [("A", 1, "B", 2.0), ("C", 2, "D", 3.0)], None),
    ("a,n,b,d\nA,1,B,2\na,n,b,d\n", [("A", 1, "B", 2.0), ("a", None, "b", None)], None),
    ("A,1,B,2\nC,2,D,3\n", [("C", 2, "D", 3.0)], [("C", None, "D", None)]),
    ("x,1,y,2\nC,2,D,3\n", [("C", 2, "D", 3.0)], [(None, None, None, None)]),
    ('a,n,b,d\n"x, y",1,B,2\n', [("x, y", 1, "B", 2.0)], None),
    ('a,n,b,d\n"say ""hi"", ok",1,B,2\n', [('say "hi", ok', 1, "B", 2.0)], None),
    ('a,n,b,d\n"two\nlines",1,B,2\n', [("two\nlines", 1, "B", 2.0)], None),
    ("﻿a,n,b,d\r\nA,1,B,2\r\n", [("A", 1, "B", 2.0)], [("A", 1, "B", 2.0)]),
    ("a,n,b,d\n", [], []),
    ("", [], []),
    ("a,n,b,d\nA,1,B,2", [("A", 1, "B", 2.0)], None),
    (" A ,n, B ,d\nx,1,y,2\n", [("x", 1, "y", 2.0)], [("x", 1, "y", 2.0)]),
    ("a,N ,b,x\nx,1,y,2\n", [("x", 1, "y", 2.0)], [("x", 1, "y", None)]),
]


@pytest.mark.parametrize("content,by_position,by_name", CASES)
def test_csv_cases(spark, content, by_position, by_name):
    assert parse(spark, content) == by_position
    if by_name is not None:
        assert parse(spark, content, bind="name") == by_name


def test_header_binding_ignores_case_and_spaces(spark):
    got = parse(spark, "D , B,N,A\n2,B,1,A\n", bind="name")
    assert got == [("A", 1, "B", 2.0)]


def test_duplicate_header_and_counts(spark):
    df = uploads(spark, [(1, "b", "k", "a,A,n\n1,2,3\n"), (2, "b", "k", "a,n\n"), (3, "b", "k", "")])
    parsed = drops.parse_uploads(df, SMALL).select("file_id", "duplicate_header", "n_records").orderBy("file_id")
    assert [tuple(r) for r in parsed.collect()] == [(1, True, 1), (2, False, 0), (3, False, 0)]


# Date arguments, null filling, column order and run metadata, on the real operators.

def test_date_argument():
    assert validate_date_key("20240229") == "2024-02-29"
    assert validate_date_key("20000229") == "2000-02-29"
    assert validate_date_key("20250430") == "2025-04-30"
    for key in (None, ""):
        with pytest.raises(ValueError, match="VER_DATE argument is required"):
            validate_date_key(key)
    for key in ("202404", "20240431", "19000229", "2024-03-05", " 20240305", "202404301", "20240430\n"):
        with pytest.raises(ValueError, match="Invalid VER_DATE format"):
            validate_date_key(key)


def test_date_key_column(spark):
    keys = ["20240229", "20230229", "20241345", "2024529", "202401011", "", None, "20240230"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(parse_date_key("k")).collect()]
    assert got == [date(2024, 2, 29)] + [None] * 7


def test_date_from_name(spark):
    names = ["f_20240101.csv", "f_120240101.csv", "f_20240101.CSV", "f_20240101.csv.gz", "f.csv", "a/b/x_20240305.csv"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(date_key_from_name(base_name("n"))).collect()]
    assert got == ["20240101", "20240101", None, None, None, "20240305"]


def test_fill_missing_columns_typed_nulls(spark):
    df = spark.createDataFrame([("t", 5)], "video_title string, views bigint")
    filled = conform(df, VIDEO_ADS)
    assert filled.columns == VIDEO_ADS.names
    assert filled.schema == T.StructType([T.StructField(f.name, f.dataType) for f in VIDEO_ADS.fields])
    row = filled.first()
    assert row.video_title == "t" and row.views == 5 and row.likes is None and row.video_category is None
    assert filled.count() == 1


def test_full_input_unchanged_and_ordered(spark):
    df = spark.createDataFrame([tuple(f"v{i}" for i in range(7))], ", ".join(f"{n} string" for n in reversed(VIDEO_ADS.names)))
    assert fill_missing_columns(df, VIDEO_ADS).columns == df.columns
    assert project_contract(df, VIDEO_ADS).columns == VIDEO_ADS.names


def test_stamp_metadata(spark):
    df = spark.createDataFrame([("t", 5)], "video_title string, views bigint")
    at = run_time_text()
    out = stamp(df, "2026-05-29", at)
    assert out.schema["partition_date"].dataType == T.DateType()
    assert out.schema["processed_at"].dataType == T.StringType()
    row = out.first()
    assert row.partition_date == date(2026, 5, 29)
    assert re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}", row.processed_at)
    assert (row.video_title, row.views) == ("t", 5)


# The daily job end to end, and its failures.

GOOD = "video_title,views,channel_name,channel_subscribers,likes,video_duration_minutes,video_category\nT,1,C,2,3,4.5,Cat\nT,1,C,2,3,4.5,Cat\n"


def test_bad_key_fails_before_reading(spark, scratch):
    class Unreadable:
        def where(self, *_):
            raise AssertionError("read before the key was checked")

    for key, message in ((None, "VER_DATE argument is required"), ("20240230", "Invalid VER_DATE format")):
        with pytest.raises(ValueError, match=message):
            ingest_daily_run(spark, Unreadable(), VIDEO_ADS, "raw", key, f"{scratch}/t")


# Made-up malformed quoting, and very long fields.
ODD_TEXT = [
    'ab"c,d\ne,f\n',
    '"abc"def,g\n',
    'a,"open\nrest,of\nfile',
    'x,"a""b""c"d"e,f\n',
    '"' + "y" * 50000 + '",z\n',
    "q" * 100000 + "," + '"' * 3001 + "\n",
    "\n\n\n",
    ",,,\n,\n",
]


@pytest.mark.parametrize("text", ODD_TEXT)
def test_tokenizer_agrees_with_reference_reading(spark, text):
    from pyspark.sql import functions as F

    from feedline.functions import csvtext
    from tests import csv_oracle

    df = spark.createDataFrame([(text,)], "content string")
    got = df.select(F.posexplode(csvtext.split_records("content")).alias("i", "raw")).select(
        "i", "raw", csvtext.split_fields("raw").alias("f")
    )
    rows = [(r.raw, list(r.f)) for r in got.orderBy("i").collect()]
    assert rows == [(raw, list(fields)) for raw, fields in csv_oracle.records(text)]


def test_strict_date_key_and_default_date(spark):
    from feedline.functions.dates import date_from_name

    ok = spark.createDataFrame([("20240229",)], "k string")
    assert ok.select(parse_date_key("k", strict=True)).first()[0] == date(2024, 2, 29)
    for key, message in ((None, "VER_DATE argument is required"), ("20240230", "Invalid VER_DATE format")):
        bad = spark.createDataFrame([(key,)], "k string")
        with pytest.raises(Exception, match=message):
            bad.select(parse_date_key("k", strict=True)).collect()
    names = spark.createDataFrame([("x/sns_20240305.csv",), ("latest.csv",), ("f_20240230.csv",)], "n string")
    got = [r[0] for r in names.select(date_from_name("n", default=date(2024, 1, 1))).collect()]
    assert got == [date(2024, 3, 5), date(2024, 1, 1), None]
    today = names.select(date_from_name("n")).collect()[1][0]
    assert today is not None
