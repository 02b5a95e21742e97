"""Stored summaries within their error bounds, and rankings kept by a stream
against a sequential model."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta

import duckdb
import pytest
from pyspark.sql import functions as F
from feedline.plans import summaries as S
from feedline.streaming import rankings as R
from tests.conftest import data


@pytest.mark.parametrize("folder", [data("odd"), data("sf0.01")])
def test_ranges_are_estimated_within_their_bounds(spark, folder):
    rows = duckdb.sql(f"SELECT partition_date, video_title, channel_name, views FROM '{folder}/video_ads.parquet'").fetchall()
    by_date: dict = {}
    for day, *row in rows:
        by_date.setdefault(day, []).append(row)
    found = {(r.partition_date, r.days): r for r in S.rolling_video_estimates(spark, folder).collect()}
    assert set(found) == {(d, n) for d in by_date for n in (7, 28)}
    for (day, length), r in found.items():
        own = [row for k in range(length) for row in by_date.get(day - timedelta(k), [])]
        videos = len({(t, c) for t, c, _ in own if t is not None and c is not None})
        views = sorted(v for *_, v in own if v is not None)
        assert r.rows == len(own) and abs(r.approx_videos - videos) <= 0.05 * videos
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            low, high = bisect_left(views, value) + 1, bisect_right(views, value)
            assert low <= high and low - 0.02 * len(views) - 1 <= q * len(views) <= high + 0.02 * len(views) + 1


def test_a_replaced_date_renews_only_its_own_summary(spark, scratch):
    rows = spark.sql("SELECT date_add(DATE'2024-03-01', int(id % 3)) partition_date, string(id) video_title, 'c' channel_name, id views FROM range(300)")
    S.store_summaries(rows, scratch + "/s")
    before = {r.partition_date: bytes(r.videos) for r in S.read_summaries(spark, scratch + "/s").collect()}
    new = spark.sql("SELECT DATE'2024-03-02' partition_date, 'x' video_title, string(NULL) channel_name, bigint(NULL) views")
    S.store_summaries(new, scratch + "/s")
    after = S.read_summaries(spark, scratch + "/s")
    assert {d for d, v in before.items() if {r.partition_date: bytes(r.videos or b"") for r in after.collect()}[d] != v} == {new.first()[0]}
    (row,) = S.estimates(after.where("partition_date = '2024-03-02'"), ["partition_date"]).collect()
    assert (row.rows, row.approx_videos, row.p50, row.p90) == (1, 0, None, None)
    (row,) = S.estimates(after.withColumn("all", F.lit(1)), ["all"]).collect()
    assert row.rows == 201 and abs(row.approx_videos - 200) <= 6 and 145 <= row.p50 <= 155


def test_rankings_sort_one_day_at_a_time(spark):
    ranked = R.daily_rankings(spark.createDataFrame([], R.KEPT))
    plan = ranked._jdf.queryExecution().sparkPlan().toString()
    below = plan[plan.index("REPARTITION_BY_COL") :]
    assert "WindowGroupLimit" in plan and "[bucket" in plan
    assert "[views" not in below
