"""Replace tables only by versions that keep their columns filled.

A drop whose header lost or misspelt a column still parses, and its rows are
published with nulls there. The guard compares each run with the table that it
would replace: if a column has values in the table and none in the run, the
run's rows are held back and the table stays as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.contract import PARTITION_COLUMN, load_contract
from feedline.plans.runs import successful_runs
from feedline.session import job_dir, run_time_text
from feedline.sinks.tables import replace_tables, version_name
from feedline.sources import drops

DECIDED = "output_bucket string, run_id bigint, lost array<string>, live_run_id bigint"


def decided_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide runs (``output_bucket``, ``run_id``, ``filled``) that come sorted
    by table and time. Only the live version's run and columns are remembered,
    so a table may have any number of runs."""
    table, live, columns = None, None, []
    for batch in batches:
        out = {name.split()[0]: [] for name in DECIDED.split(", ")}
        for row in batch.select(["output_bucket", "run_id", "filled"]).to_pylist():
            if live is None or row["output_bucket"] != table:
                table, columns = row["output_bucket"], []
            lost = [name for name in columns if name not in row["filled"]]
            if not lost:
                live, columns = row["run_id"], row["filled"]
            for name, value in zip(out, (table, row["run_id"], lost, live)):
                out[name].append(value)
        types = (pa.string(), pa.int64(), pa.list_(pa.string()), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], list(out))


def guarded_replay(
    spark: SparkSession, tables_dir: str, processed_at: str | None = None, root: str | None = None
) -> DataFrame:
    """Replay the requested runs, but hold back those that lose a column.

    Accepted runs become versions of their output table under ``<root>/tables``;
    rows that are held back go to ``<root>/held`` in the same layout, for a look
    at what went wrong. A table's first run is always accepted, and each later
    one is compared with the last accepted one. Returns each successful run with
    the columns it would lose (``lost``, empty if accepted) and the run whose
    rows the table holds afterwards (``live_run_id``).
    """
    contract = load_contract(spark, tables_dir)
    root = root or job_dir(spark, "guarded")
    successes = successful_runs(spark, tables_dir, contract, f"{root}/successes")
    uploads = drops.read_uploads(spark, tables_dir).select("file_id", "content")

    # Which columns a file fills doesn't depend on the run, so each file is looked at once.
    files = uploads.join(successes.select("file_id", PARTITION_COLUMN).dropDuplicates(["file_id"]), "file_id")
    rows = drops.published_rows(files, contract, "", keep=["file_id"])
    names = [F.when(F.count(name) > 0, F.lit(name)) for name in contract.names]
    filled = rows.groupBy("file_id").agg(F.array_compact(F.array(*names)).alias("filled"))
    decided = (
        successes.join(filled, "file_id")
        .select("output_bucket", "requested_at", "run_id", "filled")
        .repartition("output_bucket")
        .sortWithinPartitions("output_bucket", "requested_at", "run_id")
        .mapInArrow(decided_runs, DECIDED)
    )
    decided.write.parquet(f"{root}/decisions")
    decided = spark.read.schema(DECIDED).parquet(f"{root}/decisions")

    runs = successes.join(decided, ["output_bucket", "run_id"])
    version = version_name(F.col("requested_at"), F.col("run_id"))
    for folder, chosen in (("tables", F.size("lost") == 0), ("held", F.size("lost") > 0)):
        own = runs.where(chosen).select("file_id", "output_bucket", "run_id", PARTITION_COLUMN, version.alias("version"))
        published = drops.published_rows(
            uploads.join(own, "file_id"), contract, processed_at or run_time_text(), keep=["output_bucket", "run_id", "version"]
        )
        replace_tables(published, f"{root}/{folder}", "output_bucket", [PARTITION_COLUMN], "version")
    return runs.select("output_bucket", "run_id", PARTITION_COLUMN, "records", "lost", "live_run_id")
