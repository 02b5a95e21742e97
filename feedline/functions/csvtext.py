"""CSV text as Spark column expressions.

The feed's drops are UTF-8 CSV with RFC 4180 quoting. These expressions cut a
whole file's text into records and a record into fields with Java regular
expressions, so parsing stays in the JVM (whole-stage code generation, no
Python workers) and scales with the number of files, each one row.

Rules:

* a leading byte order mark is dropped;
* records end at LF or CRLF; empty lines are skipped;
* a field that starts with a quote is quoted: it may hold commas, line
  breaks and doubled quotes (``""`` is one quote); text after its closing
  quote is kept as it is, and a quote that is never closed runs to the end
  of the file;
* a quote inside an unquoted field is an ordinary character; unquoted fields
  are taken verbatim, spaces and the word ``NULL`` included;
* an empty field is null;
* a bigint is an optional sign and ASCII digits within 64 bits;
* a double is decimal or exponent form, or NaN, Inf, Infinity, optionally
  signed and surrounded by white space;
* a boolean is ``true`` or ``false`` in any case, a date ``yyyy-MM-dd``, a
  timestamp ``yyyy-MM-dd HH:mm:ss`` in UTC.

A field that does not parse as its column's type becomes null on its own;
the rest of the record stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One field: quoted (doubled quotes inside, then any text up to the next comma
# or line end, or an unclosed quote running to the end), or unquoted.
# Possessive quantifiers never backtrack, and each repetition consumes a whole
# run of characters, so long fields cannot exhaust the matcher's stack. A
# carriage return ends a record only in front of a line feed.
_RUN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+(?:"' + _RUN + r"|\z)|" + _RUN + ")"
# One record: fields separated by commas, starting with something other than
# a line break (so empty lines are skipped).
RECORD_PATTERN = r"(?!\r?\n|\z)" + _FIELD + r"(?:," + _FIELD + r")*+"
# One field, preceded by a comma (a comma is put in front of every record).
FIELD_PATTERN = r"," + "(" + _FIELD + ")"
# A quoted field: the quoted text and whatever follows the closing quote.
QUOTED_PATTERN = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)\z'
LONG_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = (
    r"^\s*[+-]?(?:(?i:nan|inf|infinity)|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
)
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), "^\\x{FEFF}", "")


def split_records(text: Column | str) -> Column:
    """array<string>: the source text of each record, without its line ending."""
    return F.regexp_extract_all(strip_bom(text), F.lit(RECORD_PATTERN), 0)


def unquote(field: Column) -> Column:
    """The value of a field as written: a quoted field loses its quotes, its
    doubled quotes become single ones and text after the closing quote is
    appended; an unquoted field is returned as it is."""
    inner = F.regexp_extract(field, QUOTED_PATTERN, 1)
    rest = F.regexp_extract(field, QUOTED_PATTERN, 2)
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def split_raw_fields(record: Column | str) -> Column:
    """array<string>: the fields of one record as written, quotes kept."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(record)), F.lit(FIELD_PATTERN), 1)


def split_fields(record: Column | str) -> Column:
    """array<string>: the field values of one record, quotes removed."""
    return F.transform(split_raw_fields(record), unquote)


def field_at(fields: Column | str, index: Column | int) -> Column:
    """The 1-based ``index``-th field, or null when the record is shorter."""
    index = F.lit(index) if isinstance(index, int) else index
    return F.try_element_at(_col(fields), index)


def typed(field: Column, data_type: T.DataType) -> Column:
    """A field's value under the contract type; null when empty or invalid."""
    present = F.when(field != "", field)
    if isinstance(data_type, T.StringType):
        return present
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(present.rlike(LONG_PATTERN), present.try_cast(data_type))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        trimmed = F.regexp_replace(present, r"^\s+|\s+\z", "")
        return F.when(present.rlike(DOUBLE_PATTERN), trimmed.try_cast(data_type))
    if isinstance(data_type, T.BooleanType):
        return F.when(F.lower(present) == "true", True).when(F.lower(present) == "false", False)
    if isinstance(data_type, T.DateType):
        return F.when(present.rlike(DATE_PATTERN), present.try_cast(data_type))
    if isinstance(data_type, T.TimestampType):
        return F.when(present.rlike(TIMESTAMP_PATTERN), F.concat(present, F.lit("Z")).try_cast(data_type))
    return present.try_cast(data_type)


def is_bad(field: Column, data_type: T.DataType) -> Column:
    """True when a field is present (non-empty) but invalid for its type."""
    return F.coalesce((field != "") & typed(field, data_type).isNull(), F.lit(False))


def normalize_name(name: Column) -> Column:
    """Header names match contract columns ignoring case and surrounding spaces."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+\z", ""))
