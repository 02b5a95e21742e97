"""Jobs over the landing log checked against the plain-Python model, on the
odd data set (nulls, repeats) and sf0.01."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.plans import drops, exports, ingest
from tests import feed_model as M
from tests.compare import assert_same, rows_of
from tests.conftest import data

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    folder = data(request.param)
    return folder, M.load_uploads(folder)


def test_read_csv_by_position(spark, case):
    folder, uploads = case
    expected = Counter()
    for u in uploads:
        for i, (_, fields) in enumerate(u.data, 1):
            vals = [M.CONVERT[t](fields[j] if j < len(fields) else None) for j, (_, t) in enumerate(M.CONTRACT)]
            expected[(u.file_id, i, *[("NaN" if isinstance(v, float) and v != v else v) for v in vals])] += 1
    assert_same(rows_of(drops.read_csv_by_position(spark, folder)), expected)


def test_file_row_counts(spark, case):
    folder, uploads = case
    expected = Counter()
    for u in uploads:
        n_bad = 0
        for _, fields in u.data:
            wrong_count = len(fields) != len(u.header)
            bad_value = any(
                M.bad(fields[j] if j < len(fields) else None, t) for j, (_, t) in enumerate(M.CONTRACT) if t != "string"
            )
            n_bad += wrong_count or bad_value
        expected[(u.file_id, u.object_key, len(u.data), n_bad)] += 1
    assert_same(rows_of(drops.file_row_counts(spark, folder)), expected)


def test_bad_value_report(spark, case):
    folder, uploads = case
    expected = Counter()
    for u in uploads:
        if u.duplicate_header:
            continue
        for name, kind in M.NUMERIC:
            values = [u.by_name_raw(f)[name] for _, f in u.data]
            bad = [v for v in values if M.bad(v, kind)]
            if bad:
                expected[(u.file_id, name, len(bad), min(bad))] += 1
    assert_same(rows_of(drops.bad_value_report(spark, folder)), expected)


def test_header_drift_report(spark, case):
    folder, uploads = case
    names = [n for n, _ in M.CONTRACT]
    expected = Counter()
    for u in uploads:
        if not u.records:
            continue
        h = u.header
        normed = [M.norm(x) for x in h]
        missing = tuple(n for n in names if n not in normed)
        extra = tuple(x for x in h if M.norm(x) not in names)
        respelled = tuple(x for x in h if M.norm(x) in names and x != M.norm(x))
        matching = [i for i, x in enumerate(normed) if x in names]
        last = matching[-1] if matching else -1
        ok = all(i < len(names) and normed[i] == names[i] for i in range(last + 1))
        expected[(u.file_id, tuple(h), missing, extra, respelled, ok)] += 1
    assert_same(rows_of(drops.header_drift_report(spark, folder)), expected)


def test_backfill_quarantine_and_repeats(spark, case, scratch):
    folder, uploads = case
    current = M.current_drops(uploads)
    published = {u.file_id for u in current.values()}
    rows, quarantined, repeats = Counter(), Counter(), Counter()
    for (bucket, day), u in current.items():
        for vals in u.bound_rows():
            rows[(bucket, *[("NaN" if isinstance(v, float) and v != v else v) for v in vals], day)] += 1
        for i, (raw, fields) in enumerate(u.data, 1):
            bound = u.by_name_raw(fields)
            if len(fields) != len(u.header):
                quarantined[(u.file_id, i, "field_count", raw)] += 1
            elif any(M.bad(bound[n], t) for n, t in M.NUMERIC):
                quarantined[(u.file_id, i, "bad_value", raw)] += 1
        texts = [raw for raw, _ in u.data]
        repeats[(u.file_id, len(texts), len(set(texts)), len(texts) - len(set(texts)))] += 1
    back = ingest.ingest_backfill(spark, folder, processed_at="2024-05-01T00:00:00.000000")
    assert_same(rows_of(back.drop("processed_at")), rows)
    assert_same(rows_of(exports.quarantine_bad_rows(spark, folder)), quarantined)
    assert_same(rows_of(drops.repeated_records_in_drops(spark, folder)), repeats)
    assert {r.file_id for r in drops.repeated_records_in_drops(spark, folder).collect()} == published


def test_empty_and_missing_dates(spark, case):
    folder, uploads = case
    empty = Counter()
    for u in uploads:
        day = M.drop_date(u.object_key)
        if day is not None and not u.data:
            empty[(u.file_id, u.bucket, u.object_key, day, "zero_bytes" if u.content == "" else "header_only")] += 1
    assert_same(rows_of(drops.empty_drops(spark, folder)), empty)

    from datetime import timedelta

    current = M.current_drops(uploads)
    keys = [
        M.real_date(k)
        for u in uploads
        for k in [m.group(1) for m in [__import__("re").fullmatch(r"sns_advertisement_([0-9]{8})\.csv", u.object_key)] if m]
    ]
    days = [d for d in keys if d is not None]
    missing = Counter()
    if days:
        day = min(days)
        while day <= max(days):
            for bucket in {u.bucket for u in uploads}:
                if (bucket, day) in current:
                    continue
                key = day.strftime("%Y%m%d")
                if any(u.bucket == bucket and u.object_key == f"_{key}.csv" for u in uploads):
                    reason = "hidden_only"
                elif any(u.bucket == bucket and u.object_key == f"sns_advertisement_{key}.csv" for u in uploads):
                    reason = "unusable"
                else:
                    reason = "no_file"
                missing[(bucket, day, reason)] += 1
            day += timedelta(days=1)
    assert_same(rows_of(drops.missing_drop_dates(spark, folder)), missing)


def _runs(folder):
    return duckdb.sql(
        f"SELECT run_id, requested_at, ver_date, input_bucket, output_bucket FROM '{folder}/job_runs.parquet'"
    ).fetchall()


def test_drop_volume_by_date(spark, case):
    folder, uploads = case
    expected = Counter()
    for (bucket, day), u in M.current_drops(uploads).items():
        bad = 0
        for _, fields in u.data:
            raw = u.by_name_raw(fields)
            bad += len(fields) != len(u.header) or any(M.bad(raw[n], t) for n, t in M.NUMERIC)
        expected[(bucket, day, u.file_id, u.size_bytes, len(u.data), bad)] += 1
    assert_same(rows_of(drops.drop_volume_by_date(spark, folder)), expected)


def test_a_lone_carriage_return_is_text_and_a_final_line_break_is_no_digit(spark):
    from feedline.functions import csvtext

    text = 'x\ry,1\r\n\r\n"a"\rb,"123\n"\n'
    rows = spark.createDataFrame([(text,)], "t string").select(csvtext.split_records("t").alias("r")).first().r
    assert rows == ["x\ry,1", '"a"\rb,"123\n"']
    value = spark.createDataFrame([("123\n",), ("12",)], "v string").select(csvtext.typed(F.col("v"), T.LongType())).collect()
    assert [r[0] for r in value] == [None, 12]
