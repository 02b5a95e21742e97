"""Results do not depend on session settings a cluster may choose
differently: ANSI mode and the session time zone."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from feedline.plans import drops, published
from tests.conftest import data

TABLES = data("odd")


def rows(df) -> Counter:
    def norm(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        return tuple(v) if isinstance(v, list) else v

    return Counter(tuple(norm(v) for v in r) for r in df.collect())


@pytest.fixture()
def setting(spark):
    """Run a job under a temporary session setting, restoring it after."""
    def run(key, value, job):
        before = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            return rows(job(spark, TABLES))
        finally:
            spark.conf.set(key, before)

    return run


@pytest.mark.parametrize(
    "job", [drops.read_csv_by_position, drops.file_row_counts, drops.bad_value_report]
)
def test_ansi_mode_does_not_change_results(spark, setting, job):
    assert setting("spark.sql.ansi.enabled", "false", job) == setting("spark.sql.ansi.enabled", "true", job)


@pytest.mark.parametrize(
    "job",
    [
        drops.late_drops,
        drops.date_from_filename,
        published.reprocessed_dates,
    ],
)
def test_session_time_zone_does_not_change_results(spark, setting, job):
    here = setting("spark.sql.session.timeZone", "America/Los_Angeles", job)
    assert here == setting("spark.sql.session.timeZone", "UTC", job)
