"""Drops written again at the same path: streams of ticks against a sequential
model, and real files that change on disk."""

from __future__ import annotations

import os

import duckdb
import pytest

from feedline.contract import VIDEO_ADS
from feedline.streaming import corrections as C
from tests.conftest import data


def test_a_file_written_again_replaces_its_date_once(spark, scratch):
    raw, target = f"{scratch}/raw", f"{scratch}/t"
    os.makedirs(raw)

    def put(day, text, modified):
        path = f"{raw}/sns_advertisement_202403{day}.csv"
        with open(path, "w", encoding="utf-8") as out:
            out.write("video_title,views\n" + text)
        os.utime(path, (modified, modified))

    def titles():
        assert (changed := C.ingest_changed_files(spark, raw, VIDEO_ADS, target)) is not None
        table = spark.read.parquet(f"{target}/rows").collect()
        return changed, sorted((r.partition_date.day, r.video_title) for r in table), len({r.processed_at for r in table})

    put("01", "a,1\n", 1000)
    put("02", "b,1\n", 1000)
    assert titles() == (2, [(1, "a"), (2, "b")], 1)
    assert titles() == (0, [(1, "a"), (2, "b")], 1)
    put("01", "c,1\n", 2000)  # as long as before
    assert titles() == (1, [(1, "c"), (2, "b")], 2)
    assert titles()[0] == 0
