"""Change-feed jobs against SQL statements of their final results; batches in
any grouping, repeats and restarts agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.operators.feed import upsert_current
from crashlens.plans import feed as FP
from crashlens.plans.preparation import ingest_accident_csv
from crashlens.plans.refresh import REFRESHED_STATE_RISK_SQL, refresh_state_risk
from crashlens.session import new_work_dir
from crashlens.sources.tables import read_accidents, read_feed
from crashlens.streaming import feed_stream as FS
from tests.compare import assert_same_rows, check_against_sql

CASES = [
    (FP.feed_dedup_messages, FP.FEED_DEDUP_SQL),
    (FP.feed_state_as_of, FP.FEED_STATE_AS_OF_SQL),
    (FP.feed_version_history, FP.FEED_VERSION_HISTORY_SQL),
    (FP.feed_upsert_current, FP.FEED_UPSERT_CURRENT_SQL),
    (FP.stream_hourly_state_counts, FP.STREAM_HOURLY_STATE_COUNTS_SQL),
    (FP.stream_late_messages, FP.STREAM_LATE_MESSAGES_SQL),
    (FP.stream_state_severity_totals, FP.STREAM_STATE_SEVERITY_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_feed_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, data_dir), data_dir, sql)


@pytest.fixture(scope="module")
def folder_dir(spark, odd_dir, tmp_path_factory):
    """The tables as folders of several files each."""
    folder = tmp_path_factory.mktemp("folders")
    for name in ("accidents", "accident_feed", "accident_csv"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [
    FP.feed_dedup_messages,
    FP.feed_upsert_current,
    refresh_state_risk,
    FP.score_feed_incidents,
    FP.stream_hourly_state_counts,
    FP.stream_late_messages,
    FP.stream_state_severity_totals,
], ids=lambda job: job.__name__)
def test_a_table_may_be_a_folder_of_files(spark, odd_dir, folder_dir, job):
    expected, found = ([tuple(r) for r in job(spark, d).collect()] for d in (odd_dir, folder_dir))
    assert expected
    assert_same_rows(found, expected)


def test_streams_over_unordered_files_and_restarts(spark, small_dir, tmp_path):
    """The feed in five files out of time order, one per micro-batch: results
    equal those of one batch. A job called again on its folder adds nothing, and
    a new file adds exactly its messages."""
    feed = read_feed(spark, small_dir).withColumn("file", F.pmod(F.xxhash64("id"), F.lit(5)))
    (tmp_path / "landing").mkdir()

    def land(i):
        feed.where(F.col("file") == i).drop("file").coalesce(1).write.parquet(f"{tmp_path}/part{i}")
        next((tmp_path / f"part{i}").glob("*.parquet")).rename(tmp_path / "landing" / f"part-{i}.parquet")

    def stream():
        return FS.read_feed_stream(spark, str(tmp_path / "landing"), max_files_per_trigger=1, file_pattern="part-*.parquet")

    work = new_work_dir(spark, "many-batches")
    jobs = {
        "counted": (FS.counted_incidents, FS.hourly_state_counts, FP.STREAM_HOURLY_STATE_COUNTS_SQL),
        "changes": (FS.state_severity_deltas, FS.totals_from_deltas, FP.STREAM_STATE_SEVERITY_TOTALS_SQL),
        "late": (FS.late_messages, lambda t: t, FP.STREAM_LATE_MESSAGES_SQL),
        "dedup": (FS.dedup_stream, lambda t: t, FP.FEED_DEDUP_SQL),
        "merge": (lambda feed: feed, lambda log: upsert_current(read_accidents(spark, small_dir), log), FP.FEED_UPSERT_CURRENT_SQL),
    }
    run = lambda name: FS.run_to_table(jobs[name][0](stream()), f"{work}/{name}", f"{work}/{name}-progress")
    for i in (3, 0, 4, 1):
        land(i)
    before = {name: run(name).count() for name in jobs}
    assert {name: run(name).count() for name in jobs} == before
    land(2)
    for name, (_, finish, sql) in jobs.items():
        check_against_sql(finish(run(name)), small_dir, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_refresh_of_state_risk(spark, request, which):
    """The report matches SQL, and a rerun on the same folder changes nothing."""
    data_dir, work = request.getfixturevalue(which), new_work_dir(spark, "refresh")
    typed = ingest_accident_csv(spark, data_dir)
    folder = typed.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
    sql = f"WITH extract_rows AS (FROM read_parquet('{folder}/*.parquet')) SELECT * FROM ({REFRESHED_STATE_RISK_SQL})"
    first = refresh_state_risk(spark, data_dir, work)
    check_against_sql(first, data_dir, sql)
    again = refresh_state_risk(spark, data_dir, work)
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in first.collect()])
    log = spark.read.parquet(f"{work}/messages")
    assert log.count() == read_feed(spark, data_dir).count()
    assert spark.read.parquet(f"{work}/extracts").count() == typed.count()


def test_a_named_job_folder_is_resumed(spark, tiny_dir):
    work = new_work_dir(spark, "resumed")
    first = FP.feed_dedup_messages(spark, tiny_dir, work).count()
    assert FP.feed_dedup_messages(spark, tiny_dir, work).count() == first
