"""Incremental ingest of completed event-log files into the typed task table.

A file stream over the event-log directory reads each new file once, in
modification-time order. Every micro-batch writes its task rows, and the paths it
read, to folders named by batch id; a replayed batch overwrites its own folders, and
paths already recorded by an earlier batch are skipped, so a file whose time is merely
touched is never read twice, even after the stream's own seen-file memory expires.
In-flight copies (``._COPYING_``), which the file stream never lists, are added by
each batch the first time it sees them. A
stopped job restarted on the same checkpoint resumes after the last committed batch.
The task table is then one row per task, the copy from the latest file winning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logshelf.operators import tasks as TK
from logshelf.sources.table import LogTable
from logshelf.streaming.streams import FILES_PER_BATCH, log_stream

TASK_ROWS = "tasks"
READ_FILES = "files"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def start_ingest(spark: SparkSession, root: str, target: str, checkpoint: str, zone: str | None = None,
                 files_per_batch: int = FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) ingesting new event-log files under ``root`` into ``target``."""
    events = log_stream(spark, root, "json", TK.TASK_SCHEMA, zone, files_per_batch)
    records = TK.task_records(events)
    files_dir = os.path.join(target, READ_FILES)
    rows_dir = os.path.join(target, TASK_ROWS)
    table = LogTable.create(spark, root, "json", TK.TASK_SCHEMA, False, zone)

    def write(batch: DataFrame, batch_id: int) -> None:
        # In-flight copies are invisible to the file stream; each batch adds those not yet read.
        copies = TK.task_records(table.read_in_flight(lineage=True)).select(*batch.columns)
        fresh = batch.unionByName(copies)
        if _exists(spark, files_dir):
            seen = (spark.read.schema("source_path STRING, batch BIGINT").parquet(files_dir)
                    .filter(F.col("batch") != batch_id).select("source_path"))
            fresh = fresh.join(seen, "source_path", "left_anti")
        fresh = fresh.persist()
        fresh.write.mode("overwrite").parquet(os.path.join(rows_dir, f"batch={batch_id}"))
        fresh.select("source_path").distinct().write.mode("overwrite").parquet(
            os.path.join(files_dir, f"batch={batch_id}"))
        fresh.unpersist()

    writer = (records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def ingested_task_table(spark: SparkSession, target: str) -> DataFrame:
    """The task table over everything ingested so far (one row per task)."""
    rows_dir = os.path.join(target, TASK_ROWS)
    if not _exists(spark, rows_dir):
        return TK.ingest_table(spark.createDataFrame([], _row_schema()))
    rows = spark.read.schema(_row_schema() + ", batch BIGINT").parquet(rows_dir).drop("batch")
    return TK.ingest_table(TK.distinct_tasks(rows))


def _row_schema() -> str:
    return (
        "app_id STRING, dt STRING, stage_id INT, stage_attempt_id INT, task_id BIGINT, executor_id STRING, "
        "host STRING, launch_time BIGINT, finish_time BIGINT, reason STRING, class_name STRING, "
        "locality STRING, run_ms BIGINT, deserialize_ms BIGINT, gc_ms BIGINT, input_bytes BIGINT, "
        "remote_read_bytes BIGINT, local_read_bytes BIGINT, fetch_wait_ms BIGINT, shuffle_read_bytes BIGINT, "
        "shuffle_write_bytes BIGINT, output_bytes BIGINT, memory_spilled_bytes BIGINT, "
        "disk_spilled_bytes BIGINT, file_modified_at TIMESTAMP, source_path STRING"
    )
