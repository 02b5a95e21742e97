"""Schema evolution: the Spark fold and the driver-side check agree on every
requested changeset; rewrites keep rows; bad changes fail before writing."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from feedline.contract import VIDEO_ADS, load_contract, published_schema
from feedline.operators.evolve import Change, ChangesetError, apply_changeset, contract_array, evolve_frame, fold_changes
from feedline.plans import schema
from tests.compare import assert_same, rows_of
from tests.conftest import data

TABLES = data("sf0.01")


def requested(folder=TABLES):
    rows = duckdb.sql(
        f"SELECT changeset_id, change_id, requested_at, action, column_name, spark_type, after_column "
        f"FROM '{folder}/schema_changes.parquet' ORDER BY changeset_id, change_id"
    ).fetchall()
    sets = {}
    for cs, cid, at, action, name, kind, after in rows:
        sets.setdefault(cs, {"at": at, "changes": []})["changes"].append((cid, Change(action, name, kind, after)))
    return sets


def python_verdict(contract, changes):
    try:
        return apply_changeset(contract, [c for _, c in changes]), None, None
    except ChangesetError as e:
        return None, e.reason, changes[e.index][0]


def test_fold_agrees_with_driver_check(spark):
    contract = load_contract(spark, TABLES)
    expected, shapes = Counter(), Counter()
    for cs, item in requested().items():
        evolved, reason, failed = python_verdict(contract, item["changes"])
        expected[(cs, len(item["changes"]), reason is None, reason, failed)] += 1
        if evolved is not None:
            for i, f in enumerate(evolved.fields, 1):
                shapes[(cs, i, f.name, type(f.dataType).__name__)] += 1
    assert_same(rows_of(schema.validate_changesets(spark, TABLES)), expected)
    assert_same(rows_of(schema.evolve_changeset(spark, TABLES)), shapes)


def test_history_applies_accepted_changesets_in_order(spark):
    contract = load_contract(spark, TABLES)
    versions = [(0, None, contract)]
    for cs, item in sorted(requested().items(), key=lambda kv: (kv[1]["at"], kv[0])):
        evolved, reason, _ = python_verdict(versions[-1][2], item["changes"])
        if reason is None:
            versions.append((len(versions), cs, evolved))
    expected = Counter(
        (v, cs, i, f.name, type(f.dataType).__name__)
        for v, cs, c in versions
        for i, f in enumerate(c.fields, 1)
    )
    assert_same(rows_of(schema.changeset_history(spark, TABLES)), expected)


def test_reasons_in_order():
    base = VIDEO_ADS
    cases = [
        (Change("Add", "x", "LongType"), "bad_action"),
        (Change("add", " x", "LongType"), "bad_name"),
        (Change("add", "partition_date", "LongType"), "reserved"),
        (Change("add", "Likes", "LongType"), "bad_name"),
        (Change("add", "likes", "LongType"), "exists"),
        (Change("delete", "Likes"), "bad_name"),
        (Change("add", "x\n", "LongType"), "bad_name"),
        (Change("delete", "comments"), "unknown"),
        (Change("add", "x", "VarcharType(20)"), "bad_type"),
        (Change("add", "x", "LongType", "view_count"), "bad_anchor"),
    ]
    for change, reason in cases:
        with pytest.raises(ChangesetError) as err:
            apply_changeset(base, [change])
        assert err.value.reason == reason, change


def test_names_that_end_in_a_line_break_are_rejected(spark):
    names = ["x" + end for end in ("\n", "\r", "\r\n", "\u0085", "\u2028", "")]
    rows = [(n, [(1, "add", name, "LongType", None)]) for n, name in enumerate(names)]
    change = "struct<change_id:bigint,action:string,column_name:string,spark_type:string,after_column:string>"
    sets = spark.createDataFrame(rows, f"n int, changes array<{change}>")
    found = sets.select("n", fold_changes(contract_array(VIDEO_ADS), F.col("changes"))["reason"]).collect()
    assert dict(tuple(r) for r in found) == {**dict.fromkeys(range(5), "bad_name"), 5: None}


def test_add_then_delete_is_identity(spark):
    df = spark.read.parquet(f"{data('odd')}/video_ads.parquet")
    added = apply_changeset(VIDEO_ADS, [Change("add", "comment_count", "LongType", "likes")])
    assert added.names[5] == "comment_count"
    back = apply_changeset(added, [Change("delete", "comment_count")])
    assert back == VIDEO_ADS
    round_trip = evolve_frame(evolve_frame(df, added), back)
    assert round_trip.columns == df.columns
    assert_same(rows_of(round_trip), rows_of(df))


def test_evolve_published_table_rewrites_under_new_contract(spark):
    out = schema.evolve_published_table(spark, data("odd"))
    assert out.columns == [
        "video_title", "views", "channel_name", "channel_subscribers", "likes",
        "video_category", "ad_slot", "partition_date", "processed_at",
    ]
    source = spark.read.parquet(f"{data('odd')}/video_ads.parquet")
    assert out.count() == source.count()
    assert out.where(F.col("ad_slot").isNotNull()).count() == 0
    expected = rows_of(source.drop("video_duration_minutes").withColumn("ad_slot", F.lit(None).cast("string")).select(*out.columns))
    assert_same(rows_of(out), expected)


def test_dropped_column_comes_back_null(spark, scratch):
    df = spark.read.parquet(f"{data('odd')}/video_ads.parquet")
    dropped, c1 = schema.evolve_table(spark, df, VIDEO_ADS, [Change("delete", "likes")], f"{scratch}/a")
    again, c2 = schema.evolve_table(spark, dropped, c1, [Change("add", "likes", "LongType", "channel_subscribers")], f"{scratch}/b")
    assert c2 == VIDEO_ADS
    assert again.where(F.col("likes").isNotNull()).count() == 0
    assert again.columns == published_schema(VIDEO_ADS).names
