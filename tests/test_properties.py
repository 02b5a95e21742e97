"""Properties of parsing and conforming, on random tables written as CSV.
The tables are generated for the test; none of their text is real data."""

from __future__ import annotations

import csv
import io
import math
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedline.contract import VIDEO_ADS
from feedline.operators.conform import conform
from feedline.sources import drops

text = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00\r"),
    max_size=12,
)
long_value = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))
double_value = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True))
row = st.tuples(
    st.one_of(st.none(), text), long_value, st.one_of(st.none(), text), long_value, long_value, double_value,
    st.one_of(st.none(), text),
)
table = st.tuples(
    st.lists(row, min_size=0, max_size=6),
    st.permutations(list(range(7))),
    st.lists(st.sampled_from(["lower", "upper", "title", "spaced"]), min_size=7, max_size=7),
    st.booleans(),
)


def render(value) -> str:
    if value is None:
        return ""
    if isinstance(value, float):
        return repr(value).replace("inf", "Inf").replace("nan", "NaN")
    return str(value)


def spell(name: str, how: str) -> str:
    return {"lower": name, "upper": name.upper(), "title": name.title(), "spaced": f" {name} "}[how]


def to_csv(rows, order, spelling, crlf) -> str:
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\r\n" if crlf else "\n", quoting=csv.QUOTE_MINIMAL)
    names = VIDEO_ADS.names
    writer.writerow([spell(names[i], spelling[i]) for i in order])
    for r in rows:
        writer.writerow([render(r[i]) for i in order])
    return out.getvalue()


def expected(r):
    # Empty text reads as null, as every empty field does.
    return tuple(None if v == "" else v for v in r)


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables=st.lists(table, min_size=1, max_size=4))
def test_header_order_and_spelling_do_not_change_by_name_result(spark, tables):
    uploads = []
    for fid, (rows, order, spelling, crlf) in enumerate(tables, 1):
        content = to_csv(rows, order, spelling, crlf)
        uploads.append((fid, "b", "k", datetime(2024, 1, 1, tzinfo=timezone.utc), len(content.encode()), content))
    df = spark.createDataFrame(
        uploads, "file_id bigint, bucket string, object_key string, uploaded_at timestamp, size_bytes bigint, content string"
    )
    parsed = drops.parse_uploads(df, VIDEO_ADS)
    records = drops.explode_records(parsed, keep=["file_id"])
    got = records.select("file_id", "record_no", *drops.bind_by_name(records, VIDEO_ADS)).collect()
    by_key = {(r.file_id, r.record_no): tuple(r)[2:] for r in got}
    want = {}
    for fid, (rows, *_rest) in enumerate(tables, 1):
        # Seven empty fields still make a record (six commas), never an empty line.
        for i, r in enumerate(rows, 1):
            want[(fid, i)] = expected(r)
    assert set(by_key) == set(want)
    for key, values in want.items():
        assert all(same(a, b) for a, b in zip(by_key[key], values)), (key, by_key[key], values)


def test_conform_is_idempotent(spark):
    df = spark.createDataFrame([("t", "5", "x")], "video_title string, views string, extra string")
    once = conform(df, VIDEO_ADS)
    twice = conform(once, VIDEO_ADS)
    assert once.schema == twice.schema and once.collect() == twice.collect()
