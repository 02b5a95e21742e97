"""Try the daily job on known drops and compare its table with the golden rows.

The whole chain runs as in production (find the date's file, read it, replace
the named table, read that by its name), but in a database and folder of its
own, so the production table isn't touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.contract import PARTITION_COLUMN
from feedline.operators.compare import diff
from feedline.plans.ingest import ingest_daily_files
from feedline.sinks.tables import EmptyInputError

CHECKED = "partition_date date, records bigint, missing bigint, unexpected bigint, passed boolean"


def check_daily_job(
    spark: SparkSession,
    raw_root: str,
    expected: DataFrame,
    contract: T.StructType,
    table_root: str,
    database: str = "feed_test",
    name: str = "video_advertisement",
) -> DataFrame:
    """Run the daily job over the files in ``raw_root`` for each date of
    ``expected``, in order, and compare ``database.name`` with that date's rows.

    Returns for each date the rows that the run reports, how many rows are
    ``missing`` and ``unexpected``, and whether there are none of either. A date
    without a file or without rows publishes nothing, so all its rows are missing.
    """
    days = [row[0] for row in expected.select(PARTITION_COLUMN).distinct().orderBy(PARTITION_COLUMN).collect()]
    columns = [*contract.names, PARTITION_COLUMN]
    checked = []
    for day in days:
        golden = expected.where(F.col(PARTITION_COLUMN) == F.lit(day))
        try:
            records = ingest_daily_files(spark, raw_root, day.strftime("%Y%m%d"), contract, table_root, database=database, name=name)
            actual = spark.table(f"`{database}`.`{name}`")
        except (FileNotFoundError, EmptyInputError):
            records, actual = 0, golden.limit(0)
        sides = diff(actual, golden, columns).groupBy("side").agg(F.sum("n").alias("n")).collect()
        n = {row.side: row.n for row in sides}
        checked.append((day, records, n.get("missing", 0), n.get("unexpected", 0), not n))
    return spark.createDataFrame(checked, CHECKED)
