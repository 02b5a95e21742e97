"""The physical plans keep the properties the jobs rely on at scale: top-k
without a full sort, a partial per-group limit before the shuffle, scans
that read only the needed columns, per-file work without a shuffle, and the
CSV regular expressions evaluated once per file."""

from __future__ import annotations

import contextlib
import io
import re

from feedline.plans import drops, published
from tests.conftest import data

TABLES = data("sf0.001")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", text)


def test_top_videos_keeps_k_rows_per_task(spark):
    text = plan_text(published.top_videos(spark, TABLES))
    assert "TakeOrderedAndProject" in text
    assert "Sort (" not in text
    assert read_schemas(text) == ["struct<video_title:string,views:bigint,channel_name:string>"]


def test_top_videos_per_date_limits_before_the_shuffle(spark):
    text = plan_text(published.top_videos_per_date(spark, TABLES))
    tree = text.split("\n\n")[0]
    limits = [m.start() for m in re.finditer("WindowGroupLimit", tree)]
    exchange = tree.find("Exchange")
    assert len(limits) == 2 and limits[0] < exchange < limits[1]


def test_count_by_date_reads_one_column_and_combines_early(spark):
    text = plan_text(published.count_by_date(spark, TABLES))
    assert read_schemas(text) == ["struct<partition_date:date>"]
    assert "partial_count" in text


def test_first_row_by_order_is_a_partial_aggregate(spark):
    text = plan_text(published.latest_video_snapshot(spark, TABLES))
    assert "partial_min" in text
    assert "Window" not in text


def test_file_counts_need_no_shuffle_after_the_spread(spark):
    text = plan_text(drops.file_row_counts(spark, TABLES))
    assert text.count("Exchange (") <= 1
    assert "RoundRobinPartitioning" in text or "Exchange (" not in text


def test_records_are_cut_once_per_file(spark):
    text = plan_text(drops.quarantine_bad_rows(spark, TABLES))
    # The record split appears in the generators that produce the records,
    # not once per later reference in filters and projections.
    assert text.count("regexp_extract_all(regexp_replace(content") <= 4
    assert "Generate" in text
