"""Structured Streaming jobs over the incident change feed.

The feed is read as a file stream. Every job writes through a checkpoint, so
a restarted query resumes from its recorded offsets and state and neither
skips nor repeats messages; file sinks commit each micro-batch once.

Event time and lateness: an hourly window [start, start + 1 h) of a
message's ``start_time`` closes two hours after it ends, measured on the
feed's arrival clock ``received_at``. Whether a message is late is a
property of the message alone (``received_at > window end + 2 h``). No job
drops rows by a watermark, so results depend neither on how the stream is cut
into micro-batches nor on the order in which files arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crashlens.operators.feed import UPSERT
from crashlens.operators.features import compact_columns
from crashlens.operators.metrics import positive_score

WINDOW = "1 hour"
ALLOWED_LATENESS = "2 hours"


def read_feed_stream(spark: SparkSession, data_dir: str, table: str = "accident_feed",
                     max_files_per_trigger: int | None = None,
                     file_pattern: str | None = None) -> DataFrame:
    """The feed under ``data_dir`` as a file stream: files matching
    ``file_pattern`` are picked up as they land in the folder. By default that
    is the table itself, which may be one file or a folder of files."""
    # A stream takes a single file only by a pattern; the braces make it one.
    path = f"{data_dir.rstrip('/')}/{file_pattern or f'{{{table}}}.parquet'}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_table(df: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
                 partition_by: list[str] | None = None) -> DataFrame:
    """Run a streaming query over everything available now into a Parquet
    folder, then return the folder as a table. Rerunning with the same
    checkpoint processes only new input."""
    writer = (
        df.writeStream.format("parquet").outputMode(output_mode)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.start(path)
    query.awaitTermination()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_foreach_batch(df: DataFrame, handler: Callable[[DataFrame, int], None],
                      checkpoint: str) -> None:
    """Run a streaming query over everything available now through an
    idempotent per-batch handler."""
    query = (
        df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


# ------------------------------------------------------------- messages ---

def dedup_stream(feed: DataFrame) -> DataFrame:
    """Each message once, whenever its copies arrive: the stream's state keeps
    every ``seq`` it has passed on, across restarts."""
    return feed.dropDuplicates(["seq"])


def with_hour_window(feed: DataFrame) -> DataFrame:
    """Countable upserts (start time and state present) with their hourly
    window and the instant the window closes."""
    start = F.date_trunc("hour", F.col("start_time"))
    return (
        feed.where((F.col("op") == UPSERT) & F.col("start_time").isNotNull()
                   & F.col("state").isNotNull())
        .withColumn("window_start", start)
        .withColumn("window_end", start + F.expr(f"INTERVAL {WINDOW}"))
        .withColumn("close_at", F.col("window_end") + F.expr(f"INTERVAL {ALLOWED_LATENESS}"))
    )


def late_messages(feed: DataFrame) -> DataFrame:
    """Messages that arrive after their window closed, each ``seq`` once,
    with how many minutes after the window's end they arrived."""
    late = with_hour_window(feed).where(F.col("received_at") > F.col("close_at"))
    lateness = (
        (F.unix_micros("received_at") - F.unix_micros("window_end")).cast("double") / F.lit(60e6)
    )
    return dedup_stream(
        late.select("seq", "id", "state", "start_time", "received_at",
                    lateness.alias("lateness_minutes"))
    )


def on_time_messages(feed: DataFrame) -> DataFrame:
    return with_hour_window(feed).where(F.col("received_at") <= F.col("close_at"))


def counted_incidents(feed: DataFrame) -> DataFrame:
    """Each incident once per state and start hour, from on-time messages."""
    keys = ["state", "window_start", "window_end", "id"]
    return on_time_messages(feed).select(*keys).dropDuplicates(keys)


def hourly_state_counts(counted: DataFrame) -> DataFrame:
    """Incidents per state and start hour from the stored rows of
    :func:`counted_incidents`."""
    return counted.groupBy("state", "window_start", "window_end").agg(F.count("*").alias("incidents"))


def severe_scores(feed: DataFrame, model: PipelineModel) -> DataFrame:
    """The model's probability of a severe incident for every upsert, each
    ``seq`` once."""
    rows = dedup_stream(feed.where(F.col("op") == UPSERT))
    scored = model.transform(compact_columns(rows, "seq"))
    return scored.select("seq", "id", positive_score().alias("severe_probability")).withColumn(
        "predicted_severe", (F.col("severe_probability") > 0.5).cast("int"))


# -------------------------------------------------------- live totals ---

DELTA_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("delta", T.LongType()),
])
_LATEST_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("severity", T.IntegerType()),
])


def _latest_version_update(key, batches: Iterator[pd.DataFrame],
                           state: GroupState) -> Iterator[pd.DataFrame]:
    """Per id: keep the message with the greatest seq and emit the change it
    makes to the (state, severity) totals as -1/+1 rows."""
    old = state.get if state.exists else None
    best = None
    for pdf in batches:
        top = pdf.loc[pdf["seq"].idxmax()]
        if best is None or top["seq"] > best["seq"]:
            best = top
    if best is None or (old is not None and best["seq"] <= old[0]):
        yield pd.DataFrame({c: [] for c in DELTA_SCHEMA.fieldNames()})
        return
    rows = []
    if old is not None and old[1] == UPSERT:
        rows.append((old[2], old[3], -1))
    sev = None if pd.isna(best["severity"]) else int(best["severity"])
    st = None if pd.isna(best["state"]) else best["state"]
    if best["op"] == UPSERT:
        rows.append((st, sev, 1))
    state.update((int(best["seq"]), best["op"], st, sev))
    yield pd.DataFrame(rows, columns=DELTA_SCHEMA.fieldNames()).astype(
        {"severity": "Int64", "delta": "int64"}
    )


def state_severity_deltas(feed: DataFrame) -> DataFrame:
    """A change log of (state, severity, ±1) rows: every time an id's latest
    message changes, its old group loses one and its new group gains one."""
    return (
        feed.select("id", "seq", "op", "state", "severity")
        .groupBy("id")
        .applyInPandasWithState(
            _latest_version_update, DELTA_SCHEMA, _LATEST_SCHEMA, "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def totals_from_deltas(deltas: DataFrame) -> DataFrame:
    """Current incidents per (state, severity) from the change log."""
    return (
        deltas.groupBy("state", "severity").agg(F.sum("delta").alias("incidents"))
        .where(F.col("incidents") > 0)
    )
