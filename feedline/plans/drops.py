"""Reports over the landing log of uploads (``feed_files``).

Per-file figures are computed with higher-order array functions on the file's
own row (its records are an array column), so they need no shuffle at all;
only reports that relate different uploads (same path, same content, same
date) group or join, and they do so on light summaries, never on content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.contract import PARTITION_COLUMN, load_contract
from feedline.functions import csvtext
from feedline.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    base_name,
    date_from_name,
    date_key_from_name,
    drop_date_of,
    parse_date_key,
    utc_date,
    utc_day_start_micros,
)
from feedline.sources import drops


def _uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drops.read_uploads(spark, tables_dir)


def _data_fields(parsed: DataFrame) -> Column:
    """array<array<string>>: the field values of each data record."""
    data = F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(0)))
    return F.transform(data, lambda r: csvtext.split_fields(r))


def _positional_bad(fields: Column, contract: T.StructType) -> Column:
    """A record with a field that is present but invalid under its column's
    type, binding by position."""
    checks = [
        csvtext.is_bad(csvtext.field_at(fields, i + 1), f.dataType)
        for i, f in enumerate(contract.fields)
        if not isinstance(f.dataType, T.StringType)
    ]
    out = F.lit(False)
    for check in checks:
        out = out | check
    return out


def read_csv_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload parsed against the contract by column position, as
    Spark's CSV reader binds a schema: the first record is the header and is
    skipped, field ``i`` fills column ``i``, bad values become null."""
    contract = load_contract(spark, tables_dir)
    parsed = drops.parse_uploads(_uploads(spark, tables_dir).select("file_id", "content"))
    records = drops.explode_records(parsed, keep=["file_id"])
    return records.select("file_id", "record_no", *drops.bind_by_position(records, contract))


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per upload, malformed ones included, and how many are
    malformed: a field count other than the header's, or a present field that
    is invalid under its column's type by position."""
    contract = load_contract(spark, tables_dir)
    parsed = drops.parse_uploads(_uploads(spark, tables_dir).select("file_id", "object_key", "content"))
    parsed = parsed.withColumn("_data", _data_fields(parsed))
    bad = F.size(
        F.filter(
            "_data",
            lambda f: (F.size(f) != F.size("header")) | _positional_bad(f, contract),
        )
    )
    return parsed.select(
        "file_id",
        "object_key",
        F.col("n_records").cast("bigint").alias("records"),
        bad.cast("bigint").alias("bad_records"),
    )


def empty_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root drops of a real date with no data record: zero bytes, or a header
    (or a single line, taken as the header) only."""
    uploads = _uploads(spark, tables_dir)
    dated = drops.root_drops(uploads.select("file_id", "bucket", "object_key", "content"))
    parsed = drops.parse_uploads(dated)
    return parsed.where(F.col("n_records") == 0).select(
        "file_id",
        "bucket",
        "object_key",
        PARTITION_COLUMN,
        F.when(F.col("content") == "", "zero_bytes").otherwise("header_only").alias("kind"),
    )


# Reasons an upload is never read by name, or read under a wrong date.
_TEMPLATE = r"^sns_advertisement_[0-9]{8}\.csv\z"
_TEMPLATE_ANY_CASE = r"(?i)^sns_advertisement_[0-9]{8}\.csv\z"
_TEMPLATE_MORE_DIGITS = r"^sns_advertisement_[0-9]{9,}\.csv\z"


def misnamed_reason(object_key: Column) -> Column:
    """Why a key is not a readable daily drop; null when it is one."""
    return (
        F.when(drop_date_of(object_key).isNotNull(), None)
        .when(object_key.contains("/"), "subfolder")
        .when(object_key.startswith("_") | object_key.startswith("."), "hidden")
        .when(object_key.rlike(_TEMPLATE), "impossible_date")
        .when(object_key.rlike(_TEMPLATE_ANY_CASE), "wrong_case")
        .when(object_key.rlike(_TEMPLATE_MORE_DIGITS), "extra_digits")
        .otherwise("no_date")
    )


def misnamed_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads the daily job would never read by name, or would date wrongly."""
    uploads = _uploads(spark, tables_dir).select("file_id", "bucket", "object_key")
    key = F.col("object_key")
    return uploads.select(
        "file_id",
        "bucket",
        "object_key",
        misnamed_reason(key).alias("reason"),
        date_key_from_name(base_name(key)).alias("date_key"),
    ).where(F.col("reason").isNotNull())


def date_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload's partition date from its name; when the name carries no
    date, the UTC date of the upload (the trigger's fallback)."""
    uploads = _uploads(spark, tables_dir).select("file_id", "object_key", "uploaded_at")
    named = uploads.select(
        "file_id",
        "object_key",
        "uploaded_at",
        base_name("object_key").alias("name"),
    ).withColumn("date_key", date_key_from_name("name"))
    return named.select(
        "file_id",
        "name",
        "date_key",
        date_from_name("object_key", default=utc_date("uploaded_at")).alias(PARTITION_COLUMN),
        F.col("date_key").isNull().alias("defaulted"),
    )


def latest_upload_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bucket path's current object: its latest upload and the number
    of versions. One aggregation with map-side combine, so a path uploaded
    very often costs no more than any other."""
    uploads = _uploads(spark, tables_dir)
    latest = uploads.groupBy("bucket", "object_key").agg(
        F.max(F.struct("uploaded_at", "file_id", "size_bytes")).alias("_latest"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select(
        "bucket",
        "object_key",
        "_latest.file_id",
        "_latest.uploaded_at",
        "_latest.size_bytes",
        "versions",
    )


def content_digest(content: Column) -> Column:
    """A fingerprint of a file's bytes: SHA-256 and length. Comparing digests
    instead of texts keeps whole files out of shuffles."""
    return F.struct(F.sha2(content, 256).alias("sha256"), F.octet_length(content).alias("bytes"))


def reuploaded_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths written more than once: each version in order, and whether its
    bytes differ from the previous version's."""
    from pyspark.sql.window import Window

    uploads = _uploads(spark, tables_dir).select(
        "bucket", "object_key", "file_id", "uploaded_at", content_digest(F.col("content")).alias("_digest")
    )
    path = Window.partitionBy("bucket", "object_key")
    ordered = path.orderBy("uploaded_at", "file_id")
    versions = uploads.select(
        "*",
        F.row_number().over(ordered).alias("version"),
        F.lag("_digest").over(ordered).alias("_previous"),
        F.count(F.lit(1)).over(path).alias("_versions"),
    )
    return versions.where(F.col("_versions") >= 2).select(
        "bucket",
        "object_key",
        F.col("version").cast("int"),
        "file_id",
        "uploaded_at",
        F.when(F.col("_previous").isNotNull(), F.col("_digest") != F.col("_previous")).alias("changed"),
    )


def late_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root drops that landed after 06:00 UTC on the day after their date,
    when the daily run meant to take them has gone."""
    uploads = drops.root_drops(_uploads(spark, tables_dir).select("file_id", "bucket", "object_key", "uploaded_at"))
    deadline = utc_day_start_micros(PARTITION_COLUMN) + F.lit(MICROS_PER_DAY + 6 * MICROS_PER_HOUR)
    late_micros = F.unix_micros("uploaded_at") - deadline
    return uploads.where(late_micros > 0).select(
        "file_id",
        "bucket",
        "object_key",
        PARTITION_COLUMN,
        "uploaded_at",
        (late_micros / F.lit(float(MICROS_PER_HOUR))).alias("hours_late"),
    )


def duplicate_drop_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads whose bytes equal an upload under another path or bucket.
    Grouping is on a digest of the content, so no file text is shuffled."""
    uploads = (
        _uploads(spark, tables_dir)
        .where(F.col("content") != "")
        .select("file_id", "bucket", "object_key", content_digest(F.col("content")).alias("_digest"))
    )
    groups = (
        uploads.groupBy("_digest")
        .agg(
            F.min("file_id").alias("group_id"),
            F.count(F.lit(1)).alias("members"),
            F.count_distinct("bucket", "object_key").alias("_paths"),
        )
        .where(F.col("_paths") >= 2)
    )
    return uploads.join(groups, "_digest").select("group_id", "file_id", "bucket", "object_key", "members")


def repeated_records_in_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records repeated verbatim inside each published drop."""
    contract = load_contract(spark, tables_dir)
    current = drops.current_drops(_uploads(spark, tables_dir), contract)
    parsed = drops.parse_uploads(current.select("file_id", "content"))
    data = F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(0)))
    return parsed.select(
        "file_id",
        F.col("n_records").cast("bigint").alias("records"),
        F.size(F.array_distinct(data)).cast("bigint").alias("distinct_records"),
    ).withColumn("repeated", F.col("records") - F.col("distinct_records"))


def _numeric_fields(contract: T.StructType) -> list[T.StructField]:
    return [f for f in contract.fields if not isinstance(f.dataType, T.StringType)]


def _bound_field(at: Column):
    """A lambda taking a record's fields to the field bound at ``at``."""
    return lambda fields: F.when(at > 0, csvtext.field_at(fields, at))


def _bad_for(data_type: T.DataType):
    """A lambda telling whether a field is bad for ``data_type``."""
    return lambda value: csvtext.is_bad(value, data_type)


def bad_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload and numeric contract column, bound by header name: the
    number of present fields that do not parse, and the smallest of them."""
    contract = load_contract(spark, tables_dir)
    uploads = _uploads(spark, tables_dir).select("file_id", "content")
    parsed = drops.parse_uploads(uploads, contract).where(~F.col("duplicate_header"))
    parsed = parsed.withColumn("_data", _data_fields(parsed))
    per_column = []
    for field in _numeric_fields(contract):
        values = F.transform("_data", _bound_field(F.col(f"_at_{field.name}")))
        bad = F.filter(values, _bad_for(field.dataType))
        per_column.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.size(bad).cast("bigint").alias("bad"),
                F.array_min(bad).alias("first_bad"),
            )
        )
    report = parsed.select("file_id", F.explode(F.array(*per_column)).alias("r"))
    return report.select("file_id", "r.column_name", "r.bad", "r.first_bad").where(F.col("bad") > 0)


def header_drift(header: Column, contract: T.StructType) -> dict[str, Column]:
    """Compare a header with the contract: missing, extra and respelled
    names, and whether binding by position agrees with binding by name."""
    columns = F.array(*[F.lit(f.name) for f in contract.fields])
    lowered = F.array(*[F.lit(f.name.lower()) for f in contract.fields])
    names = F.transform(header, csvtext.normalize_name)

    def matches(h: Column) -> Column:
        return F.array_contains(lowered, csvtext.normalize_name(h))

    def matched_column(h: Column) -> Column:
        return F.element_at(columns, F.array_position(lowered, csvtext.normalize_name(h)).cast("int"))

    last_match = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(names), F.lit(1))),
        F.lit(0),
        lambda acc, i: F.when(
            (i <= F.size(names)) & F.array_contains(lowered, F.try_element_at(names, i)), i
        ).otherwise(acc),
    )
    positional_ok = F.when(last_match == 0, F.lit(True)).otherwise(
        F.forall(
            F.sequence(F.lit(1), F.greatest(last_match, F.lit(1))),
            lambda i: F.coalesce(F.try_element_at(names, i) == F.try_element_at(lowered, i), F.lit(False)),
        )
    )
    return {
        "missing": F.filter(columns, lambda c: ~F.array_contains(names, F.lower(c))),
        "extra": F.filter(header, lambda h: ~matches(h)),
        "respelled": F.filter(header, lambda h: matches(h) & (h != matched_column(h))),
        "positional_ok": positional_ok,
    }


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload's header against the contract (uploads with a record)."""
    contract = load_contract(spark, tables_dir)
    parsed = drops.parse_uploads(_uploads(spark, tables_dir).select("file_id", "content"))
    parsed = parsed.where(F.size("records") > 0)
    drift = header_drift(F.col("header"), contract)
    return parsed.select(
        "file_id",
        "header",
        drift["missing"].alias("missing"),
        drift["extra"].alias("extra"),
        drift["respelled"].alias("respelled"),
        drift["positional_ok"].alias("positional_ok"),
    )


def quarantine(parsed_records: DataFrame, contract: T.StructType) -> DataFrame:
    """Malformed records of bound uploads with a reason: ``field_count`` (a
    field count other than the header's) before ``bad_value`` (a present
    numeric field that does not parse, bound by name)."""
    raw = drops.raw_by_name(contract)
    bad_value = F.lit(False)
    for field in _numeric_fields(contract):
        bad_value = bad_value | csvtext.is_bad(raw[field.name], field.dataType)
    reason = (
        F.when(F.col("n_fields") != F.size("header"), "field_count").when(bad_value, "bad_value")
    )
    return parsed_records.select("file_id", "record_no", reason.alias("reason"), "raw").where(
        F.col("reason").isNotNull()
    )


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed records of the published drops, set aside with a reason."""
    contract = load_contract(spark, tables_dir)
    current = drops.current_drops(_uploads(spark, tables_dir), contract)
    parsed = drops.parse_uploads(current.select("file_id", "content"), contract)
    records = drops.explode_records(parsed, keep=["file_id"])
    return quarantine(records, contract)


def missing_drop_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dates, between the first and last dated root drop of any bucket,
    on which a raw bucket publishes nothing, and why: only a hidden ``_<K>``
    file, only unusable drops, or no file at all."""
    contract = load_contract(spark, tables_dir)
    uploads = _uploads(spark, tables_dir)
    names = uploads.select("bucket", "object_key")
    span = (
        drops.root_drops(names)
        .agg(F.struct(F.min(PARTITION_COLUMN).alias("first"), F.max(PARTITION_COLUMN).alias("last")))
        .scalar()
    )
    # Every bucket with every date of the span; both are small dimensions.
    calendar = names.select("bucket").distinct().select(
        "bucket", F.explode(F.sequence(span["first"], span["last"])).alias(PARTITION_COLUMN)
    )
    published = drops.current_drops(uploads.select(*drops.UPLOAD_COLUMNS), contract).select("bucket", PARTITION_COLUMN)
    # What each bucket holds for a date, in one aggregation over names.
    hidden_key = F.regexp_extract("object_key", r"^_([0-9]{8})\.csv\z", 1)
    hidden_day = F.when(hidden_key != "", parse_date_key(hidden_key))
    kinds = (
        names.select("bucket", F.coalesce(drop_date_of("object_key"), hidden_day).alias(PARTITION_COLUMN), hidden_day.isNotNull().alias("_hidden"))
        .where(F.col(PARTITION_COLUMN).isNotNull())
        .groupBy("bucket", PARTITION_COLUMN)
        .agg(F.max("_hidden").alias("_hidden"), F.max(~F.col("_hidden")).alias("_named"))
    )
    gaps = calendar.join(published, ["bucket", PARTITION_COLUMN], "left_anti").join(kinds, ["bucket", PARTITION_COLUMN], "left")
    reason = F.when(F.col("_hidden"), "hidden_only").when(F.col("_named"), "unusable").otherwise("no_file")
    return gaps.select("bucket", PARTITION_COLUMN, reason.alias("reason"))


def drop_volume_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket and date with a published drop: that upload, its bytes,
    its data records and how many of them are malformed (field count other
    than the header's, or a present numeric field that does not parse when
    bound by name), to watch the feed's volume and quality over time. The
    counts come from each file's own row, with no shuffle of records."""
    contract = load_contract(spark, tables_dir)
    current = drops.current_drops(_uploads(spark, tables_dir), contract)
    parsed = drops.parse_uploads(current, contract)
    parsed = parsed.withColumn("_data", _data_fields(parsed))

    def malformed(fields: Column) -> Column:
        bad = F.size(fields) != F.size("header")
        for field in _numeric_fields(contract):
            at = F.col(f"_at_{field.name}")
            bad = bad | csvtext.is_bad(F.when(at > 0, csvtext.field_at(fields, at)), field.dataType)
        return bad

    return parsed.select(
        "bucket",
        PARTITION_COLUMN,
        "file_id",
        "size_bytes",
        F.col("n_records").cast("bigint").alias("records"),
        F.size(F.filter("_data", malformed)).cast("bigint").alias("malformed"),
    )
