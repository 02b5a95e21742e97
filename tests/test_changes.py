"""Jobs that follow how published tables and their contract change over time,
against sequential models in plain Python."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from feedline.contract import VIDEO_ADS, load_contract
from feedline.operators.compare import apply_changes
from feedline.operators.evolve import Change, ChangesetError, apply_changeset
from feedline.plans import changes, ingest, schema
from feedline.sources import drops
from tests import csv_oracle as O
from tests import feed_model as M
from tests.compare import _norm, assert_same, rows_of
from tests.conftest import data
from tests.test_schema import requested


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request):
    folder = data(request.param)
    return folder, M.load_uploads(folder)


def in_order(uploads):
    """The uploads that replace a date, one after another."""
    for u in sorted(uploads, key=lambda u: (u.uploaded_at, u.file_id)):
        if M.drop_date(u.object_key) and u.publishable:
            yield u, (u.bucket, M.drop_date(u.object_key))


def test_change_feed_matches_successive_tables(spark, case):
    folder, uploads = case
    table, expected = {}, Counter()
    for u, key in in_order(uploads):
        before, after = table.get(key, Counter()), Counter(_norm(r) for r in u.bound_rows())
        for kind, rows in (("insert", after - before), ("delete", before - after)):
            expected.update((u.file_id, *key, kind, n, *row) for row, n in rows.items())
        table[key] = after
    feed = changes.published_change_feed(spark, folder)
    assert {k[3] for k in expected} == {"insert", "delete"}
    assert_same(rows_of(feed), expected)


def test_applying_the_changes_gives_the_table(spark, case):
    folder, _ = case
    columns = ["bucket", "partition_date", *VIDEO_ADS.names]
    uploads = drops.read_uploads(spark, folder)
    feed = changes.upload_changes(uploads, VIDEO_ADS).join(uploads.select("file_id", "uploaded_at"), "file_id")
    late = F.col("uploaded_at") > F.lit("2024-03-20").cast("timestamp")
    early = apply_changes(uploads.sparkSession.createDataFrame([], feed.select(*columns).schema), feed.where(~late), columns)
    assert_same(rows_of(early), rows_of(ingest.backfill_rows(uploads.where(~late), VIDEO_ADS, "").select(*columns)))
    final = apply_changes(early, feed.where(late), columns)
    assert_same(rows_of(final), rows_of(ingest.backfill_rows(uploads, VIDEO_ADS, "").select(*columns)))


def test_the_same_rows_in_another_order_change_nothing(spark):
    text = "video_title,views\na,1\nb,NaN\na,1\n"
    other = "views,video_title\nNaN,b\n1,a\n1,a\n"
    rows = [(n, "b", "sns_advertisement_20240301.csv", datetime(2024, 3, 2, n), 9, t) for n, t in enumerate((text, other, text + "c,\n"))]
    uploads = spark.createDataFrame(rows, "file_id long, bucket string, object_key string, uploaded_at timestamp, size_bytes long, content string")
    found = changes.upload_changes(uploads, VIDEO_ADS).select("file_id", "change", "n", "video_title", "views")
    assert_same(rows_of(found), Counter([(0, "insert", 2, "a", 1), (0, "insert", 1, "b", None), (2, "insert", 1, "c", None)]))


def to_boolean(v):
    return {"true": True, "false": False}.get((v or "").lower())


def to_moment(pattern, form):
    def convert(v):
        try:
            return datetime.strptime(v, form) if re.fullmatch(pattern, v or "", re.ASCII) else None
        except ValueError:
            return None

    return convert


def to_int(v):
    found = O.to_long(v)
    return found if found is not None and -(2**31) <= found < 2**31 else None


CONVERT = {
    "StringType": O.to_string, "LongType": O.to_long, "DoubleType": O.to_double, "IntegerType": to_int, "BooleanType": to_boolean,
    "DateType": to_moment(r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), "TimestampType": to_moment(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
}


def test_every_type_of_a_contract_is_read_by_its_rule(spark):
    texts = [
        "", "true", "FALSE", "t", "1", "2024-02-29", "2024-2-29", "2023-02-29", "2024-02-29 10:00:00", "2024-02-29T10:00:00",
        "2024-02-29 25:00:00", "2147483648", "-2147483648", " 7", "1e3", "2024-02-29\n", "x",
    ]
    from feedline.contract import TYPE_NAMES
    from feedline.functions.csvtext import typed

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = df.select("t", *[typed(F.col("t"), kind).alias(name) for name, kind in TYPE_NAMES.items()]).collect()
    for row in found:
        for name in TYPE_NAMES:
            want = CONVERT[name](row.t)
            want = want.date() if name == "DateType" and want else want
            assert row[name] == want, (name, row.t)


def contracts(folder, spark):
    """Every contract version with the time from which it holds."""
    versions = [(datetime.min.replace(tzinfo=timezone.utc), load_contract(spark, folder))]
    for _, item in sorted(requested(folder).items(), key=lambda kv: (kv[1]["at"], kv[0])):
        try:
            versions.append((item["at"], apply_changeset(versions[-1][1], [c for _, c in item["changes"]])))
        except ChangesetError:
            pass
    return versions


def test_daily_ingest_of_the_first_bucket(spark, case):
    folder, uploads = case
    newest = {}
    for u in uploads:
        day = M.drop_date(u.object_key)
        if day:
            key = (u.bucket, day)
            newest[key] = max(newest.get(key, u), u, key=lambda u: (u.uploaded_at, u.file_id))
    bucket, day = min((k for k, u in newest.items() if u.publishable), key=lambda k: (k[0], -k[1].toordinal()))
    expected = Counter(_norm((*row, day, "P")) for row in newest[bucket, day].bound_rows())
    assert_same(rows_of(ingest.ingest_daily(spark, folder, processed_at="P")), expected)


def test_named_table_answers_the_saved_query(spark, case):
    folder, uploads = case
    rows = [r for u in M.current_drops(uploads).values() for r in u.bound_rows()]
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, (r[0] or "").encode(), r[2] is None, (r[2] or "").encode()))
    found = ingest.query_named_table(spark, folder).collect()
    assert [tuple(r) for r in found] == [(r[0], r[1], r[2]) for r in order[:10]]


@pytest.mark.parametrize(
    "job, change",
    [(schema.evolve_add_column, Change("add", "comment_count", "LongType", "likes")), (schema.evolve_drop_column, Change("delete", "video_duration_minutes"))],
)
def test_evolved_tables_keep_every_row(spark, case, job, change):
    folder, _ = case
    names = apply_changeset(VIDEO_ADS, [change]).names + ["partition_date", "processed_at"]
    out = job(spark, folder)
    assert out.columns == names
    kept = ", ".join("NULL" if n == "comment_count" else n for n in names)
    expected = duckdb.sql(f"SELECT {kept} FROM '{folder}/video_ads.parquet'").fetchall()
    assert_same(rows_of(out), Counter(_norm(r) for r in expected))
    assert date(2024, 3, 1) in {r.partition_date for r in out.select("partition_date").distinct().collect()}


def test_proposed_columns_match_a_scan_of_all_values(spark, case):
    folder, uploads = case
    found = {}
    for u in uploads:
        names = [M.norm(h) for h in u.header]
        if u.duplicate_header or not set(names) & set(VIDEO_ADS.names):
            continue
        for at, name in enumerate(names):
            if name in VIDEO_ADS.names or not re.fullmatch("[a-z][a-z0-9_]*", name) or name in ("partition_date", "processed_at"):
                continue
            files, values = found.setdefault(name, ([], []))
            files.append(u.uploaded_at.replace(tzinfo=None))
            values += [f[at] for _, f in u.data if at < len(f) and f[at] != ""]
    expected = Counter()
    for name, (files, values) in found.items():
        kinds = [k for k in ("LongType", "DoubleType") if values and all(CONVERT[k](v) is not None for v in values)]
        expected[(name, (kinds + ["StringType"])[0], len(files), len(values), min(files))] += 1
    assert expected
    assert_same(rows_of(schema.propose_new_columns(spark, folder)), expected)
