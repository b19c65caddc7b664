"""Reading the raw tables from a folder of Parquet files, one file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.schema import FACT_INPUTS, RAW_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, read lazily so filters and column choices reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str,
                names: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    """A bundle of named raw tables."""
    return {name: read_table(spark, folder, name) for name in names}


def read_fact_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The eight tables the fact table is built from."""
    return read_tables(spark, folder, FACT_INPUTS)
