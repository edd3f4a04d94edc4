"""Exactly-once upserts of keyed rows into a current table.

A stream's ``foreachBatch`` writes each micro-batch's winning row per key to
``changes/batch=<id>`` with overwrite, so a batch replayed after a failure
rewrites the same folder instead of adding rows.  The current table is the
winner per key over all change folders under a total order (``max`` of a
struct of the ordering columns); because that maximum does not depend on how
rows were grouped into batches, any batch split, arrival order or restart
gives the same table.  The stream checkpoint records which source files were
consumed, so a restart neither loses nor repeats input.  Merged versions of the
current table are kept per last batch id, so each run only folds new batches
into the latest version.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def state_folder(root: str, source: str) -> str:
    """A stable state folder per source path, so restarts resume and sources never mix."""
    return f"{root}/{hashlib.sha1(source.encode()).hexdigest()[:16]}"


def winners(df: DataFrame, key: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per ``key`` (nulls lowest)."""
    best = F.max(F.struct(*[F.col(c).alias(f"o_{i}") for i, c in enumerate(order)],
                          *[F.col(c).alias(f"p_{c}") for c in payload]))
    agg = df.groupBy(*key).agg(best.alias("_w"))
    return agg.select(*key, *[F.col(f"_w.o_{i}").alias(c) for i, c in enumerate(order)],
                      *[F.col(f"_w.p_{c}").alias(c) for c in payload if c not in order])


def run_upsert(spark: SparkSession, source: str, state: str,
               prepare: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
               key: list[str], order: list[str], payload: list[str],
               max_files_per_trigger: int | None = None, file_filter: str | None = None) -> DataFrame:
    """Consume every new Parquet file under the folder ``source`` and return the current table.

    ``file_filter`` restricts the folder to file names matching a glob.
    ``prepare(batch) -> (rows, quarantine)`` turns a micro-batch into candidate
    rows and the rows set aside.  The current table is also written to
    ``state/current``.
    """
    batch_reader = spark.read
    reader = spark.readStream
    if file_filter:
        batch_reader = batch_reader.option("pathGlobFilter", file_filter)
        reader = reader.option("pathGlobFilter", file_filter)
    reader = reader.schema(batch_reader.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, bad = prepare(batch)
        bad.write.mode("overwrite").parquet(f"{state}/quarantine/batch={batch_id}")
        winners(rows, key, order, payload).write.mode("overwrite").parquet(f"{state}/changes/batch={batch_id}")

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_table(spark, state, key, order, payload)


def stream_source(spark: SparkSession, table: str) -> tuple[str, str | None]:
    """The folder to stream a table from, and the file name to pick there.

    A table stored as a folder of parts is its own source; one stored as a
    single file is picked from the folder that holds it.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return table, None
    return table.rpartition("/")[0], table.rpartition("/")[2]


def current_table(spark: SparkSession, state: str, key: list[str], order: list[str],
                  payload: list[str]) -> DataFrame:
    """Merge the change folders newer than the latest current version into it.

    Versions live in ``current/v=<last batch id>``; each run reads one version
    plus the new batches only, so its cost follows the table and the new
    input, not the whole history of changes.
    """
    changes_root = f"{state}/changes"
    changes = spark.read.option("basePath", changes_root).parquet(f"{changes_root}/batch=*")
    last_batch = changes.agg(F.max("batch")).first()[0]
    if last_batch is None:  # no valid row has arrived yet
        return changes.drop("batch")
    versions = _latest_version(spark, f"{state}/current")
    if versions is not None and versions >= last_batch:
        return spark.read.parquet(f"{state}/current/v={versions}")
    fresh = changes.where(F.col("batch") > F.lit(-1 if versions is None else versions)).drop("batch")
    if versions is not None:
        base = spark.read.parquet(f"{state}/current/v={versions}")
        fresh = fresh.unionByName(base.select(*fresh.columns))
    target = f"{state}/current/v={last_batch}"
    winners(fresh, key, order, payload).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _latest_version(spark: SparkSession, root: str) -> int | None:
    """The highest ``v=`` folder under ``root``, or None before the first merge."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    found = [int(st.getPath().getName()[2:]) for st in fs.listStatus(path)
             if st.isDirectory() and st.getPath().getName().startswith("v=")
             and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return max(found) if found else None
