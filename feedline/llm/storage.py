"""Tables that cut a long lineage, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedline.session import job_dir


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared working folder and read back.

    Later steps read the files, so a lost executor costs only its running
    tasks, and values such as generated ids can't change when a task repeats.
    """
    path = job_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now. It does so
    only after the driver has collected its garbage, which may take long."""
    spark.sparkContext._jvm.System.gc()
