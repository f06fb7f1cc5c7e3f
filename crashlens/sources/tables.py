"""Readers for the stored incident tables.

Each table is one Parquet dataset. Reading through ``spark.read.parquet``
lets Catalyst prune columns and push filters into the scan, so a report that
needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCIDENTS = "accidents"
FEED = "accident_feed"
CSV_LINES = "accident_csv"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCIDENTS)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_LINES)
