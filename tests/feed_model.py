"""A plain-Python model of the feed's rules, row by row, used as the
brute-force answer for jobs that SQL cannot state (CSV text inside a column,
sequential replays)."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import duckdb

from tests import csv_oracle as O

CONTRACT = [
    ("video_title", "string"),
    ("views", "long"),
    ("channel_name", "string"),
    ("channel_subscribers", "long"),
    ("likes", "long"),
    ("video_duration_minutes", "double"),
    ("video_category", "string"),
]
CONVERT = {"string": O.to_string, "long": O.to_long, "double": O.to_double}
NUMERIC = [(n, t) for n, t in CONTRACT if t != "string"]


def norm(name: str) -> str:
    return re.sub(r"^\s+|\s+$", "", name).lower()


def real_date(key):
    if key is None or not re.fullmatch(r"[0-9]{8}", key):
        return None
    try:
        return datetime.strptime(key, "%Y%m%d").date()
    except ValueError:
        return None


def drop_date(object_key: str):
    m = re.fullmatch(r"sns_advertisement_([0-9]{8})\.csv", object_key)
    return real_date(m.group(1)) if m else None


class Upload:
    def __init__(self, row):
        self.file_id, self.bucket, self.object_key, self.uploaded_at, self.size_bytes, self.content = row
        self.uploaded_at = self.uploaded_at.astimezone(timezone.utc)
        self.records = O.records(self.content)
        self.header = self.records[0][1] if self.records else []
        self.data = self.records[1:]
        names = [norm(h) for h in self.header]
        self.duplicate_header = len(set(names)) != len(names)
        self.at = {n: (names.index(n) + 1 if n in names else 0) for n, _ in CONTRACT}

    @property
    def publishable(self) -> bool:
        return len(self.data) > 0 and not self.duplicate_header

    def by_name_raw(self, fields):
        return {n: (fields[self.at[n] - 1] if 0 < self.at[n] <= len(fields) else None) for n, _ in CONTRACT}

    def bound_rows(self):
        for _, fields in self.data:
            raw = self.by_name_raw(fields)
            yield tuple(CONVERT[t](raw[n]) for n, t in CONTRACT)


def bad(value, kind) -> bool:
    return value is not None and value != "" and CONVERT[kind](value) is None


def load_uploads(folder: str) -> list[Upload]:
    rows = duckdb.sql(
        f"SELECT file_id, bucket, object_key, uploaded_at, size_bytes, content FROM '{folder}/feed_files.parquet'"
    ).fetchall()
    return [Upload(r) for r in rows]


def current_drops(uploads: list[Upload]) -> dict:
    """(bucket, date) -> the upload the backfill publishes."""
    best = {}
    for u in uploads:
        day = drop_date(u.object_key)
        if day is None or not u.publishable:
            continue
        key = (u.bucket, day)
        if key not in best or (u.uploaded_at, u.file_id) > (best[key].uploaded_at, best[key].file_id):
            best[key] = u
    return best


def assess_run(uploads: list[Upload], bucket: str, key, at):
    """(error, upload) for a daily run of ``bucket``/``key`` seeing uploads up to ``at``."""
    if key is None or key == "":
        return "VER_DATE argument is required", None
    if real_date(key) is None:
        return "Invalid VER_DATE format", None
    at = at.astimezone(timezone.utc)

    def latest(path):
        found = [u for u in uploads if u.bucket == bucket and u.object_key == path and u.uploaded_at <= at]
        return max(found, key=lambda u: (u.uploaded_at, u.file_id)) if found else None

    named, hidden = latest(f"sns_advertisement_{key}.csv"), latest(f"_{key}.csv")
    if named is None and hidden is not None:
        return "hidden input file", hidden
    if named is None:
        return "input file not found", None
    if named.duplicate_header:
        return "duplicate header name", named
    if not named.data:
        return "no records", named
    return None, named
