"""Reports without exact SQL: approximate statistics within their stated
error, the preview, re-processed dates, exports and the legacy table."""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict
from datetime import date, datetime

import duckdb
import pytest

from feedline.plans import exports, published
from tests.compare import rows_of
from tests.conftest import data

FOLDERS = ["odd", "sf0.01"]


def ads(folder):
    return duckdb.sql(f"SELECT * FROM '{folder}/video_ads.parquet'").fetchall()


def key(category):
    return category.strip().lower()


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_error(spark, folder):
    views = defaultdict(list)
    for r in ads(data(folder)):
        if r[6] is not None and r[1] is not None:
            views[key(r[6])].append(r[1])
    got = {r.category: r for r in published.views_quantiles_by_category(spark, data(folder)).collect()}
    assert set(got) == set(views)
    for cat, values in views.items():
        values.sort()
        n = len(values)
        assert got[cat].n == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, "returned value is not a value of the category"
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n, (cat, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_videos_within_five_percent(spark, folder):
    rows, videos = Counter(), defaultdict(set)
    for r in ads(data(folder)):
        rows[r[7]] += 1
        if r[0] is not None and r[2] is not None:
            videos[r[7]].add((r[0], r[2]))
    got = published.approx_distinct_videos_by_date(spark, data(folder)).collect()
    assert {r.partition_date for r in got} == set(rows)
    for r in got:
        assert r.rows == rows[r.partition_date]
        exact = len(videos[r.partition_date])
        assert abs(r.approx_videos - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_channels(spark, folder):
    counts = Counter(r[2] for r in ads(data(folder)) if r[2] is not None)
    total = sum(counts.values())
    got = {r.channel_name: r for r in published.approx_top_channels(spark, data(folder)).collect()}
    for name, c in counts.items():
        if c >= 0.01 * total:
            assert name in got
        if c < 0.005 * total:
            assert name not in got
    for name, r in got.items():
        assert abs(r.approx_rows - counts[name]) <= 0.001 * total
        assert math.isclose(r.share, r.approx_rows / total)


def test_preview_rows_come_from_the_table(spark):
    table = rows_of(spark.read.parquet(f"{data('odd')}/video_ads.parquet"))
    for n, job in ((10, published.preview), (100, published.preview_100)):
        got = rows_of(job(spark, data("odd")))
        assert sum(got.values()) == min(n, sum(table.values()))
        assert not (got - table)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reprocessed_dates(spark, folder):
    runs = defaultdict(set)
    for r in ads(data(folder)):
        runs[r[7]].add(r[8])
    expected = Counter()
    for day, texts in runs.items():
        latest = max(texts, key=lambda t: (datetime.fromisoformat(t), t))
        lag = (datetime.fromisoformat(latest) - datetime.combine(day, datetime.min.time())).total_seconds() / 3600
        if lag > 48:
            expected[(day, latest, len(texts), float(f"{lag:.9g}"))] += 1
    assert rows_of(published.reprocessed_dates(spark, data(folder))) == expected


def test_export_result_reads_back_top_videos(spark):
    assert rows_of(exports.export_result(spark, data("odd"))) == rows_of(published.top_videos(spark, data("odd")))


def test_quarantine_table_of_a_clean_feed_is_empty(spark, scratch):
    # A made-up landing log whose only drop is well formed.
    import os

    from feedline.plans import exports

    text = "video_title,views,channel_name,channel_subscribers,likes,video_duration_minutes,video_category\nT,1,C,2,3,4.5,Cat\n"
    uploads = spark.createDataFrame(
        [(1, "raw", "sns_advertisement_20240101.csv", datetime(2024, 1, 2), len(text), text)],
        "file_id bigint, bucket string, object_key string, uploaded_at timestamp, size_bytes bigint, content string",
    )
    tables = os.path.join(scratch, "tables")
    uploads.write.parquet(f"{tables}/feed_files.parquet")
    spark.read.parquet(f"{data('odd')}/contract_fields.parquet").write.parquet(f"{tables}/contract_fields.parquet")
    out = exports.quarantine_bad_rows(spark, tables)
    assert out.columns == ["file_id", "record_no", "reason", "raw"] and out.count() == 0


def test_equal_rows_meet_in_bounded_parts(spark, scratch, monkeypatch):
    # Rows made up for the test: each stands twice, once with the other zero.
    rows = [(f"title {k}" if k % 7 else None, k, zero, date(2024, 3, 1), "x") for k in range(60) for zero in (0.0, -0.0)]
    rows += [("nan", None, float("nan"), date(2024, 3, 2), "x")] * 3
    columns = "video_title string, views bigint, video_duration_minutes double, partition_date date, processed_at string"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/video_ads.parquet")
    monkeypatch.setattr(published, "PART_ROWS", 10)
    once = published.dedupe_published(spark, scratch)
    assert once.count() == 61
    assert once.rdd.getNumPartitions() > 120 // 10
    counts = published.repeated_rows_by_date(spark, scratch)
    assert "REPARTITION_BY_NUM" in counts._jdf.queryExecution().sparkPlan().toString()
    assert rows_of(counts) == Counter([(date(2024, 3, 1), 120, 60, 60), (date(2024, 3, 2), 3, 1, 2)])
