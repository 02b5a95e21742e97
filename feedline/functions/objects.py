"""Object keys as storage notifications deliver them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_key(raw_key: Column) -> Column:
    """URL-decode a notified object key: ``+`` is a space and ``%XY`` the
    byte with hex value XY, the bytes read as UTF-8; null if malformed."""
    return F.try_url_decode(raw_key)
