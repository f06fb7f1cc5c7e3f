"""Change-feed jobs: de-duplicated messages, state as of an instant, the
merged incident table, hourly counts with allowed lateness, late-message
quarantine and live per-state severity totals.

Streaming jobs read ``accident_feed`` as a file stream, keep their
checkpoints and outputs in the shared folder ``work``, and return the stored
result once everything available has been processed. A job called again with
the same ``work`` resumes there and reads new messages only; without it, each
call starts afresh. The ``*_SQL``
constants state the final results in plain SQL for checks in DuckDB.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import feed as FD
from crashlens.plans.models import store_severe_model
from crashlens.schema import INCIDENT_NAMES
from crashlens.session import new_work_dir
from crashlens.sources.sinks import write_table
from crashlens.sources.tables import read_accidents, read_feed
from crashlens.streaming import feed_stream as FS

DEFAULT_AS_OF = "2020-01-01 00:00:00"
_INCIDENT_LIST = ", ".join(INCIDENT_NAMES)


def feed_dedup_messages(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Every feed message once, by seq, read as a stream."""
    work = work or new_work_dir(spark, "feed-dedup")
    deduped = FS.dedup_stream(FS.read_feed_stream(spark, data_dir))
    return FS.run_to_table(deduped, f"{work}/messages", f"{work}/checkpoint")


FEED_DEDUP_SQL = "SELECT DISTINCT * FROM accident_feed"


def feed_state_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each incident as the feed stood at ``as_of``."""
    return FD.state_as_of(read_feed(spark, data_dir), as_of)


FEED_STATE_AS_OF_SQL = (
    f"SELECT seq, {_INCIDENT_LIST} FROM (SELECT *, row_number() OVER "
    "(PARTITION BY id ORDER BY seq DESC) AS rn FROM accident_feed "
    f"WHERE received_at <= (TIMESTAMP '{DEFAULT_AS_OF}' AT TIME ZONE 'UTC')) "
    "WHERE rn = 1 AND op = 'upsert'"
)


def feed_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every incident version with the period in which it was current."""
    return write_table(FD.version_history(read_feed(spark, data_dir)), new_work_dir(spark, "feed-history"))


FEED_VERSION_HISTORY_SQL = (
    f"SELECT seq, received_at AS valid_from, valid_to, {_INCIDENT_LIST} FROM (SELECT *, "
    "lead(received_at) OVER (PARTITION BY id ORDER BY seq) AS valid_to "
    "FROM (SELECT DISTINCT * FROM accident_feed)) WHERE op = 'upsert'"
)


def feed_upsert_current(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The incident table with the feed merged in.

    The stream appends each message to a stored log once; the latest message per
    id then decides, so copies and messages out of order change nothing. The
    merged table is written anew, and the incident table stays as it is."""
    work = work or new_work_dir(spark, "feed-merge")
    messages = FS.read_feed_stream(spark, data_dir).select(*FD.MESSAGE_COLUMNS, *INCIDENT_NAMES)
    log = FS.run_to_table(messages, f"{work}/messages", f"{work}/checkpoint")
    return write_table(FD.upsert_current(read_accidents(spark, data_dir), log), new_work_dir(spark, "feed-merged"))


FEED_UPSERT_CURRENT_SQL = (
    f"SELECT {_INCIDENT_LIST} FROM accidents WHERE id NOT IN (SELECT id FROM accident_feed) "
    f"UNION ALL SELECT {_INCIDENT_LIST} FROM (SELECT *, row_number() OVER "
    "(PARTITION BY id ORDER BY seq DESC) AS rn FROM accident_feed) WHERE rn = 1 AND op = 'upsert'"
)


def stream_hourly_state_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Distinct incidents per state and start hour among the messages that
    arrived within two hours of the hour's end."""
    work = work or new_work_dir(spark, "hourly-counts")
    counted = FS.counted_incidents(FS.read_feed_stream(spark, data_dir))
    return FS.hourly_state_counts(FS.run_to_table(counted, f"{work}/counted", f"{work}/checkpoint"))


_WINDOW_SQL = (
    "(SELECT *, date_trunc('hour', start_time AT TIME ZONE 'UTC') AS ws FROM accident_feed "
    "WHERE op = 'upsert' AND start_time IS NOT NULL AND state IS NOT NULL)"
)

STREAM_HOURLY_STATE_COUNTS_SQL = (
    "SELECT state, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, "
    f"count(DISTINCT id) AS incidents FROM {_WINDOW_SQL} "
    "WHERE (received_at AT TIME ZONE 'UTC') <= ws + INTERVAL 3 HOUR GROUP BY 1, 2, 3"
)


def stream_late_messages(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Quarantine table of messages that arrived after their window closed."""
    work = work or new_work_dir(spark, "late-messages")
    late = FS.late_messages(FS.read_feed_stream(spark, data_dir))
    return FS.run_to_table(late, f"{work}/quarantine", f"{work}/checkpoint")


STREAM_LATE_MESSAGES_SQL = (
    "SELECT DISTINCT seq, id, state, start_time, received_at, "
    "(epoch_us(received_at AT TIME ZONE 'UTC') - epoch_us(ws + INTERVAL 1 HOUR)) / 60e6 "
    f"AS lateness_minutes FROM {_WINDOW_SQL} "
    "WHERE (received_at AT TIME ZONE 'UTC') > ws + INTERVAL 3 HOUR"
)


def stream_state_severity_totals(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Live incidents per state and severity: a stored change log of ±1 rows
    kept by a stateful stream, summed into current totals."""
    work = work or new_work_dir(spark, "severity-totals")
    deltas = FS.state_severity_deltas(FS.read_feed_stream(spark, data_dir))
    log = FS.run_to_table(deltas, f"{work}/changes", f"{work}/checkpoint")
    return FS.totals_from_deltas(log)


STREAM_STATE_SEVERITY_TOTALS_SQL = (
    "SELECT state, severity, count(*) AS incidents FROM (SELECT *, row_number() OVER "
    "(PARTITION BY id ORDER BY seq DESC) AS rn FROM accident_feed) "
    "WHERE rn = 1 AND op = 'upsert' GROUP BY 1, 2"
)


def score_feed_incidents(spark: SparkSession, data_dir: str, work: str | None = None,
                         model_path: str | None = None) -> DataFrame:
    """How likely each incident on the feed is severe, scored once per message.

    ``model_path`` names a model stored before; without it, one is fitted on
    the incident table and stored, and calls with the same ``work`` go on with
    it. Missing weather takes the means kept in the model, so a score does not
    depend on what else arrives.
    """
    work = work or new_work_dir(spark, "feed-scores")
    model = PipelineModel.load(model_path or _own_model(spark, data_dir, work))
    scores = FS.severe_scores(FS.read_feed_stream(spark, data_dir), model)
    return FS.run_to_table(scores, f"{work}/scores", f"{work}/checkpoint")


def _own_model(spark: SparkSession, data_dir: str, work: str) -> str:
    """Path of the model that ``work`` uses, noted there once it is stored."""
    noted = f"{work}/model-path"
    try:
        return spark.read.schema("path string").parquet(noted).first().path
    except AnalysisException:
        path = store_severe_model(spark, data_dir)
        return write_table(spark.createDataFrame([(path,)], "path string"), noted).first().path
