"""Reports over the published table (``video_ads``): counts, rankings,
profiles, growth and approximate statistics.

A *video* is a pair of non-null ``video_title`` and ``channel_name``,
compared exactly as stored. Text orders by Unicode code point (Spark compares
UTF-8 bytes, which is the same order). Every report is an aggregation with
map-side combine, a ranking that keeps k rows per task, or a window over one
video's dates; none sorts a whole channel or date in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedline.contract import PARTITION_COLUMN, PROCESSED_COLUMN, VIDEO_ADS
from feedline.operators.ordering import Key, first_by
from feedline.operators.ranking import top_k, top_k_per_group
from feedline.sources.tables import read_table

VIDEO = ["video_title", "channel_name"]
#: Rows that one task compares with each other.
PART_ROWS = 1_200_000


def _published(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "video_ads")


def _videos(df: DataFrame) -> DataFrame:
    return df.where(F.col("video_title").isNotNull() & F.col("channel_name").isNotNull())


def category_key(category: Column) -> Column:
    """A category with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(category, r"^\s+|\s+$", ""))


def _equal_rows_together(df: DataFrame) -> DataFrame:
    """``df`` with equal rows in one partition of about ``PART_ROWS`` rows.

    Grouping by whole rows hardly shrinks them, so a task that groups what it
    reads holds all of it in memory, however much that is.
    """
    return df.repartition(df.count() // PART_ROWS + 1, *df.columns)


def _view_order() -> list[Column]:
    return [
        F.col("views").desc_nulls_last(),
        F.col("video_title").asc_nulls_last(),
        F.col("channel_name").asc_nulls_last(),
    ]


def count_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows per partition date, newest date first."""
    df = _published(spark, tables_dir)
    return (
        df.groupBy(PARTITION_COLUMN)
        .agg(F.count(F.lit(1)).alias("record_count"))
        .orderBy(F.col(PARTITION_COLUMN).desc())
    )


def count_by_date_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows per date and category, categories as stored."""
    df = _published(spark, tables_dir)
    return df.groupBy(PARTITION_COLUMN, "video_category").agg(F.count(F.lit(1)).alias("record_count"))


def preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` published rows with all columns (the exploration query)."""
    return _published(spark, tables_dir).limit(n)


def preview_100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The larger saved preview: any 100 rows."""
    return preview(spark, tables_dir, 100)


def top_videos(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most viewed published rows as title, views and channel; ties by
    title, then channel; null views last."""
    df = _published(spark, tables_dir).select("video_title", "views", "channel_name")
    return top_k(df, _view_order(), k)


def top_videos_per_date(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most viewed published rows of each date, ranked 1..k."""
    df = _published(spark, tables_dir).select(PARTITION_COLUMN, "video_title", "views", "channel_name")
    ranked = top_k_per_group(df, [PARTITION_COLUMN], _view_order(), k)
    return ranked.select(PARTITION_COLUMN, "rank", "video_title", "views", "channel_name")


def top_channels_by_views(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Channels ranked by the summed reach (largest views) of their videos."""
    df = _videos(_published(spark, tables_dir))
    reach = df.groupBy(*VIDEO).agg(F.max("views").alias("reach")).where(F.col("reach").isNotNull())
    channels = reach.groupBy("channel_name").agg(
        F.sum("reach").alias("total_views"), F.count(F.lit(1)).alias("videos")
    )
    ranked = top_k(channels, [F.col("total_views").desc(), F.col("channel_name").asc()], k, rank="rank")
    return ranked.select("rank", "channel_name", "total_views", "videos")


def channel_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and channel: rows, distinct titles, summed views and likes,
    largest subscriber count."""
    df = _published(spark, tables_dir).where(F.col("channel_name").isNotNull())
    return df.groupBy(PARTITION_COLUMN, "channel_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("video_title").alias("videos"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.max("channel_subscribers").alias("max_subscribers"),
    )


def category_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and category (spelling variants merged): rows, summed views
    and the mean of the finite durations."""
    df = _published(spark, tables_dir).where(F.col("video_category").isNotNull())
    duration = F.col("video_duration_minutes")
    finite = F.when(~F.isnan(duration) & (F.abs(duration) != F.lit(float("inf"))), duration)
    return (
        df.withColumn("category", category_key(F.col("video_category")))
        .groupBy(PARTITION_COLUMN, "category")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("views").alias("views"),
            F.avg(finite).alias("avg_duration"),
        )
    )


def engagement_ranking(spark: SparkSession, tables_dir: str, k: int = 20, min_views: int = 1000) -> DataFrame:
    """Videos ranked by likes per view on their latest published date."""
    df = _videos(_published(spark, tables_dir))
    chosen = first_by(
        df,
        VIDEO,
        [
            Key(PARTITION_COLUMN, descending=True),
            Key("views", descending=True),
            Key("likes", descending=True),
        ],
        [PARTITION_COLUMN, "views", "likes"],
    )
    kept = chosen.where((F.col("views") >= min_views) & F.col("likes").isNotNull()).withColumn(
        "like_rate", F.col("likes").cast("double") / F.col("views").cast("double")
    )
    order = [F.col("like_rate").desc(), F.col("video_title").asc(), F.col("channel_name").asc()]
    ranked = top_k(kept, order, k, rank="rank")
    return ranked.select("rank", "video_title", "channel_name", PARTITION_COLUMN, "views", "likes", "like_rate")


def video_view_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's views from one published date to its next."""
    df = _videos(_published(spark, tables_dir))
    daily = df.groupBy(*VIDEO, PARTITION_COLUMN).agg(F.max("views").alias("views"))
    window = Window.partitionBy(*VIDEO).orderBy(PARTITION_COLUMN)
    steps = daily.select(
        *VIDEO,
        PARTITION_COLUMN,
        "views",
        F.lag(PARTITION_COLUMN).over(window).alias("prev_date"),
        F.lag("views").over(window).alias("prev_views"),
    )
    return steps.where(F.col("prev_date").isNotNull()).withColumn(
        "delta", F.col("views") - F.col("prev_views")
    )


def channel_subscriber_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's subscriber change between its first and last dates
    with a subscriber count."""
    df = _published(spark, tables_dir).where(
        F.col("channel_name").isNotNull() & F.col("channel_subscribers").isNotNull()
    )
    # The complement reverses the order of integers, so the least struct has the most subscribers.
    ends = df.groupBy("channel_name").agg(
        F.min(F.struct(PARTITION_COLUMN, F.bitwise_not("channel_subscribers").alias("least"))).alias("_first"),
        F.max(F.struct(PARTITION_COLUMN, "channel_subscribers")).alias("_last"),
    )
    joined = ends.select(
        "channel_name",
        F.col(f"_first.{PARTITION_COLUMN}").alias("first_date"),
        F.bitwise_not(F.col("_first.least")).alias("first_subscribers"),
        F.col(f"_last.{PARTITION_COLUMN}").alias("last_date"),
        F.col("_last.channel_subscribers").alias("last_subscribers"),
    )
    return joined.select(
        "channel_name",
        "first_date",
        "last_date",
        "first_subscribers",
        "last_subscribers",
        (F.col("last_subscribers") - F.col("first_subscribers")).alias("growth"),
    )


def latest_video_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's most recent published state."""
    df = _videos(_published(spark, tables_dir))
    snap = first_by(
        df,
        VIDEO,
        [
            Key(PARTITION_COLUMN, descending=True),
            Key("views", descending=True),
            Key("likes", descending=True),
            Key("channel_subscribers", descending=True),
            Key("video_category"),
        ],
        [PARTITION_COLUMN, "views", "likes", "channel_subscribers", "video_category"],
    )
    return snap.select(
        *VIDEO,
        F.col(PARTITION_COLUMN).alias("last_date"),
        "views",
        "likes",
        "channel_subscribers",
        "video_category",
    )


def new_videos_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: videos seen for the first time, and all videos seen."""
    df = _published(spark, tables_dir)
    video_dates = _videos(df).select(*VIDEO, PARTITION_COLUMN).distinct()
    active = video_dates.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("active_videos"))
    first = video_dates.groupBy(*VIDEO).agg(F.min(PARTITION_COLUMN).alias(PARTITION_COLUMN))
    new = first.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("new_videos"))
    dates = df.select(PARTITION_COLUMN).distinct()
    return (
        dates.join(new, PARTITION_COLUMN, "left")
        .join(active, PARTITION_COLUMN, "left")
        .select(
            PARTITION_COLUMN,
            F.coalesce("new_videos", F.lit(0)).cast("bigint").alias("new_videos"),
            F.coalesce("active_videos", F.lit(0)).cast("bigint").alias("active_videos"),
        )
    )


def category_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category values that differ only in case or surrounding spaces."""
    df = _published(spark, tables_dir).where(F.col("video_category").isNotNull())
    variants = df.groupBy(F.col("video_category").alias("variant")).agg(F.count(F.lit(1)).alias("rows"))
    variants = variants.withColumn("category_key", category_key(F.col("variant")))
    # The window runs over distinct stored values only, a few per key.
    spelled = variants.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("category_key")))
    return spelled.where(F.col("_n") >= 2).select("category_key", "variant", "rows")


def reprocessed_dates(spark: SparkSession, tables_dir: str, min_lag_hours: float = 48.0) -> DataFrame:
    """Published dates whose latest run came more than ``min_lag_hours``
    after the date began."""
    df = _published(spark, tables_dir).select(PARTITION_COLUMN, PROCESSED_COLUMN).distinct()
    parsed = df.withColumn("_at", F.col(PROCESSED_COLUMN).try_cast("timestamp_ntz"))
    runs = parsed.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("runs"),
        F.max(F.struct("_at", PROCESSED_COLUMN)).alias("_latest"),
    )
    # Wall-clock arithmetic on local date-times without zone: no time zone
    # (and no daylight saving shift) enters the difference.
    start = F.col(PARTITION_COLUMN).cast("timestamp_ntz")
    lag_micros = F.timestamp_diff("MICROSECOND", start, F.col("_latest._at"))
    out = runs.select(
        PARTITION_COLUMN,
        F.col(f"_latest.{PROCESSED_COLUMN}").alias(PROCESSED_COLUMN),
        "runs",
        (lag_micros / F.lit(3_600_000_000.0)).alias("lag_hours"),
    )
    return out.where(F.col("lag_hours") > min_lag_hours)


def views_quantiles_by_category(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of views per category.
    ``percentile_approx`` keeps a bounded sketch per task (relative rank
    error 1/accuracy) and merges sketches, so no category is sorted whole."""
    df = _published(spark, tables_dir).where(F.col("video_category").isNotNull() & F.col("views").isNotNull())
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    per = df.groupBy(category_key(F.col("video_category")).alias("category")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return per.select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_videos_by_date(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per date: exact rows and a HyperLogLog++ estimate of distinct videos
    (relative standard deviation ``rsd``)."""
    df = _published(spark, tables_dir)
    video = F.when(
        F.col("video_title").isNotNull() & F.col("channel_name").isNotNull(), F.struct(*VIDEO)
    )
    return df.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(video, rsd).alias("approx_videos")
    )


def approx_top_channels(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Channels holding at least ``min_share`` of the rows with a channel.
    Counts come from one aggregation with map-side combine (exact, which is
    within any error bound); the total is a scalar subquery."""
    df = _published(spark, tables_dir).where(F.col("channel_name").isNotNull())
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy("channel_name").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(min_share) * total).select(
        "channel_name", "approx_rows", (F.col("approx_rows") / total).alias("share")
    )


def dedupe_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published rows with exact repeats removed (null equals null, NaN
    equals NaN, text compared exactly)."""
    return _equal_rows_together(_published(spark, tables_dir)).distinct()


def repeated_rows_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: all rows, distinct rows and the repeats between them."""
    df = _published(spark, tables_dir)
    copies = _equal_rows_together(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    counts = copies.groupBy(PARTITION_COLUMN).agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return counts.select(
        PARTITION_COLUMN, "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated")
    )


def null_rate_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and source column: rows and nulls (NaN is a value)."""
    df = _published(spark, tables_dir)
    names = [f.name for f in VIDEO_ADS.fields]
    counts = df.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(n).isNull()).alias(n) for n in names],
    )
    long = counts.unpivot([PARTITION_COLUMN, "rows"], names, "column_name", "nulls")
    return long.select(PARTITION_COLUMN, "column_name", "rows", F.col("nulls").cast("bigint"))


def diff_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published rows of the golden dates against the golden expectation,
    ignoring the run time: every differing row with its multiplicity."""
    from feedline.operators.compare import diff

    actual = _published(spark, tables_dir)
    expected = read_table(spark, tables_dir, "expected_ads")
    dates = expected.select(PARTITION_COLUMN).distinct()
    actual = actual.join(dates, PARTITION_COLUMN, "left_semi")
    columns = [f.name for f in VIDEO_ADS.fields] + [PARTITION_COLUMN]
    return diff(actual, expected, columns)
