"""Writers: Parquet tables and headed CSV reports.

Writing a result and reading it back also cuts the plan's lineage: later
jobs start from the stored files instead of recomputing every step, and a
lost executor only costs the tasks that read from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Stands for an absent field while reading; Unicode keeps these two characters
#: out of text, so no real value equals it.
_ABSENT = "\uFDD0\uFDD1"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing what is there) and
    return the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv_report(df: DataFrame, path: str) -> DataFrame:
    """Write a (small) report as a headed CSV folder and return it read
    back with the report's own schema. Spaces at a text's edges stay."""
    edges = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(header=True, **edges).csv(path)
    return df.sparkSession.read.options(header=True, **edges).schema(df.schema).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema, line_breaks: bool = True) -> DataFrame:
    """Read a headed CSV file or folder with an explicit schema; fields bind
    by position and unreadable values become NULL.

    An empty field is NULL and a quoted empty one is empty text. Quotes are
    doubled inside quoted text; backslashes are plain characters. With
    ``line_breaks`` quoted text may span lines, and each file is read by one
    task; switch it off to split large files that have none.
    """
    return spark.read.options(
        header=True, multiLine=line_breaks, escape='"', nullValue=_ABSENT, mode="PERMISSIVE",
        timestampFormat="yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]").schema(schema).csv(path)
