"""Intermediate tables in the shared work folder.

A staged table is computed once and can be read any number of times; when an
executor is lost, later steps read it again instead of recomputing what led to
it. Tables lie below ``<spark.checkpoint.dir>/llm`` in a new folder each and
are left there, since a lazy result may still read them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from basketflow.session import work_path


def new_folder(df: DataFrame, name: str) -> str:
    return work_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and return a frame that reads it."""
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
