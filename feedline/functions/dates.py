"""Date keys (``yyyymmdd``) and the dates carried in file names."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name of a daily drop at the root of a raw bucket.
DROP_PREFIX = "sns_advertisement_"
# The fallback name the daily job also tries, which Spark treats as hidden.
HIDDEN_PREFIX = "_"
DROP_SUFFIX = ".csv"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_key(key: Column | str, strict: bool = False) -> Column:
    """``yyyymmdd`` text to a date; null unless exactly eight ASCII digits
    forming a real Gregorian date. Nothing is trimmed or repaired. With
    ``strict``, a missing or invalid key fails the query instead, with the
    same messages as a run's key check."""
    key = _col(key)
    parsed = F.when(key.rlike(r"^[0-9]{8}\z"), F.try_to_date(key, "yyyyMMdd"))
    if not strict:
        return parsed
    return (
        F.when(key.isNull() | (key == ""), F.raise_error(F.lit("VER_DATE argument is required")))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit("Invalid VER_DATE format: "), key)))
        .otherwise(parsed)
    )


def base_name(path: Column | str) -> Column:
    """The text after the last ``/`` of an object key or path."""
    return F.regexp_extract(_col(path), r"([^/]*)\z", 1)


def date_key_from_name(name: Column | str) -> Column:
    """The eight digits before a final ``.csv`` (case-sensitive) of a file
    name, the last eight when more digits precede; null when absent."""
    key = F.regexp_extract(_col(name), r"([0-9]{8})\.csv\z", 1)
    return F.when(key != "", key)


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone:
    whole days since the epoch, counted in microseconds."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def date_from_name(name: Column | str, default: Column | date | None = None) -> Column:
    """The partition date a file name carries (see :func:`date_key_from_name`):
    null for an impossible date, and ``default`` (today in UTC when omitted)
    only when the name carries no date at all."""
    key = date_key_from_name(base_name(name))
    if default is None:
        fallback = utc_date(F.current_timestamp())
    elif isinstance(default, Column):
        fallback = default
    else:
        fallback = F.lit(default.isoformat()).cast("date")
    return F.when(key.isNull(), fallback).otherwise(parse_date_key(key))


def utc_date_key(ts: Column | str) -> Column:
    """The UTC date of an instant as ``yyyymmdd``."""
    return F.date_format(utc_date(ts), "yyyyMMdd")


def utc_day_start_micros(day: Column | str) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date."""
    return F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY)


def drop_key_of(object_key: Column | str) -> Column:
    """The date key of an object named exactly ``sns_advertisement_<K>.csv``
    at a bucket's root with eight digits, else null (date not checked)."""
    return F.regexp_extract(_col(object_key), r"^sns_advertisement_([0-9]{8})\.csv\z", 1)


def drop_date_of(object_key: Column | str) -> Column:
    """The partition date of a root drop ``sns_advertisement_<K>.csv`` whose
    key is a real date; null for every other name."""
    key = drop_key_of(object_key)
    return F.when(key != "", parse_date_key(key))


def drop_path(key: Column | str) -> Column:
    return F.concat(F.lit(DROP_PREFIX), _col(key), F.lit(DROP_SUFFIX))


def hidden_path(key: Column | str) -> Column:
    return F.concat(F.lit(HIDDEN_PREFIX), _col(key), F.lit(DROP_SUFFIX))
