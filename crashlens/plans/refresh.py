"""Nightly refresh: bring new extract files and feed messages into the incident
table and show how each state's risk changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import feed as FD
from crashlens.operators import risk as RK
from crashlens.schema import INCIDENT_NAMES
from crashlens.session import new_work_dir
from crashlens.sources import extract_lines as XL
from crashlens.sources.sinks import write_table
from crashlens.sources.tables import read_accidents, read_csv_lines
from crashlens.streaming import feed_stream as FS


def refresh_state_risk(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Incidents, risk score and high-risk label of each state before and after
    the refresh.

    Extract files and feed messages are read as streams into tables below
    ``work``; a job called again with the same folder loads only what is new.
    Equal extract rows count once, and the latest message per id decides, so
    repeats change nothing. The refreshed incident table, the extract lines with
    a wrong number of fields and the report are stored; the incident table that
    was read stays as it is.
    """
    work = work or new_work_dir(spark, "risk-refresh")
    out = new_work_dir(spark, "refreshed")
    rows = XL.parse_lines(FS.read_feed_stream(spark, data_dir, "accident_csv")).select(*INCIDENT_NAMES)
    extracts = FS.run_to_table(rows, f"{work}/extracts", f"{work}/extracts-progress")
    messages = FS.read_feed_stream(spark, data_dir).select(*FD.MESSAGE_COLUMNS, *INCIDENT_NAMES)
    log = FS.run_to_table(messages, f"{work}/messages", f"{work}/messages-progress")
    write_table(XL.misfit_lines(read_csv_lines(spark, data_dir)), f"{out}/misfit_lines")

    before = read_accidents(spark, data_dir).select(*INCIDENT_NAMES)
    after = write_table(FD.upsert_current(before.unionByName(extracts.distinct()), log), f"{out}/incidents")
    old, new = (RK.high_risk_label(write_table(RK.risk_totals(table), f"{out}/{name}"))
                for name, table in (("totals_before", before), ("totals_after", after)))
    return write_table(RK.risk_change(old, new), f"{out}/state_risk")


#: Needs the typed rows of the extract files as a table ``extract_rows``.
REFRESHED_STATE_RISK_SQL = f"""
WITH t AS (SELECT * FROM (SELECT {", ".join(INCIDENT_NAMES)} FROM accidents
             UNION ALL SELECT DISTINCT {", ".join(INCIDENT_NAMES)} FROM extract_rows) r
           WHERE NOT EXISTS (SELECT 1 FROM accident_feed f WHERE f.id = r.id)),
m AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM accident_feed),
u AS (SELECT state, severity FROM t UNION ALL SELECT state, severity FROM m WHERE rn = 1 AND op = 'upsert'),
b AS (SELECT state, count(*) AS n, count(*) * avg(severity) AS r FROM accidents GROUP BY state),
a AS (SELECT state, count(*) AS n, count(*) * avg(severity) AS r FROM u GROUP BY state)
SELECT coalesce(b.state, a.state) AS state, coalesce(b.n, 0) AS incidents_before, coalesce(a.n, 0) AS incidents_after,
  b.r AS Risk_Score_before, a.r AS Risk_Score_after,
  CASE WHEN b.n IS NULL THEN NULL WHEN b.r > (SELECT quantile_disc(r, 0.75) FROM b) THEN 1 ELSE 0 END AS Is_High_Risk_before,
  CASE WHEN a.n IS NULL THEN NULL WHEN a.r > (SELECT quantile_disc(r, 0.75) FROM a) THEN 1 ELSE 0 END AS Is_High_Risk_after
FROM b FULL JOIN a ON b.state IS NOT DISTINCT FROM a.state
"""
