"""Ingesting raw exports as they arrive in a watched folder.

Each table has its own stream over its folder. The stream only tells which
files are new; each is parsed like any other export, with its columns matched by
header name to the declared schema. Every micro-batch appends its good rows to the raw table and its malformed lines to
the table's quarantine, each under a folder named by the batch id and written
with overwrite, so a batch replayed after a restart replaces its own output
instead of adding it twice. The stream's checkpoint records which files were
taken, so no file is skipped or taken twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketflow.schema import RAW_SCHEMAS
from basketflow.sources.csv_ingest import read_csv_typed, split_rejected

BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def read_new_files(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The ``path`` of every file that arrives in ``folder``; contents are not read."""
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE)
            .option("maxFilesPerTrigger", str(files_per_batch)).load(folder).select("path"))


def _append_batch(table: str, declared: T.StructType, table_path: str, quarantine_path: str):
    def append(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.collect()]
        if not paths:
            return
        # Rejected lines can only be told from parsed ones that are kept.
        parsed = [read_csv_typed(batch.sparkSession, path, declared).persist() for path in paths]
        try:
            parts = zip(*[split_rejected(rows, declared, table) for rows in parsed])
            for rows, target in zip(parts, (table_path, quarantine_path)):
                found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
                found.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        finally:
            for rows in parsed:
                rows.unpersist()
    return append


def start_file_ingest(spark: SparkSession, table: str, folder: str, table_path: str,
                      quarantine_path: str, checkpoint: str, files_per_batch: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Start ingesting the exports of ``table`` arriving in ``folder``."""
    declared = RAW_SCHEMAS[table]
    writer = (read_new_files(spark, folder, files_per_batch).writeStream
              .foreachBatch(_append_batch(table, declared, table_path, quarantine_path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_counts(spark: SparkSession, table_paths: dict[str, str]) -> DataFrame:
    """Rows stored so far per table."""
    rows = []
    for table, path in table_paths.items():
        rows.append((table, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint")
