"""Change-feed semantics in batch form: de-duplication, latest version per
incident, state as of an instant, and merging into the incident table.

A feed message carries ``seq`` (delivery order), ``received_at``, ``op``
(``upsert`` or ``delete``) and the 46 incident columns. For every id the
message with the greatest ``seq`` decides: an upsert is the incident's full
new state, a delete removes it. Redelivered copies share their ``seq`` and are
identical, so de-duplicating on ``seq`` is exact.

"Latest per id" is an aggregate (``max`` of a struct led by ``seq``), not a
window: each task reduces its own messages per id before the shuffle, so an
id with millions of versions costs one record per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.schema import INCIDENT_NAMES

UPSERT = "upsert"
DELETE = "delete"
MESSAGE_COLUMNS = ["seq", "received_at", "op"]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def dedup_messages(feed: DataFrame) -> DataFrame:
    """Each message once: copies sharing a ``seq`` are identical, so any one
    represents them."""
    return feed.dropDuplicates(["seq"])


def latest_per_id(messages: DataFrame, key: str = "id") -> DataFrame:
    """The message with the greatest ``seq`` for every id, all columns kept.
    Copies of one message tie on ``seq`` and are identical."""
    others = [c for c in messages.columns if c not in ("seq", key)]
    packed = F.max(F.struct(_q("seq"), *[_q(c) for c in others])).alias("_m")
    return messages.groupBy(key).agg(packed).select(
        key, *[F.col("_m")[c].alias(c) for c in ["seq", *others]]
    ).select(*messages.columns)


def state_as_of(feed: DataFrame, as_of: str | Column) -> DataFrame:
    """Each incident as the feed stood at ``as_of``: among messages received
    at or before it, the latest per id decides; deletes give no row."""
    cutoff = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    latest = latest_per_id(feed.where(F.col("received_at") <= cutoff))
    return latest.where(F.col("op") == UPSERT).select("seq", *INCIDENT_NAMES)


def version_history(feed: DataFrame) -> DataFrame:
    """Every version of every incident with the period in which it was current:
    from its arrival to that of the id's next message, or open-ended.

    A delete ends a version and gives no row. One shuffle by id serves both the
    removal of redelivered copies and the look at the next message.
    """
    once = feed.repartition("id").dropDuplicates(["id", "seq"])
    following = F.lead("received_at").over(Window.partitionBy("id").orderBy("seq"))
    return once.withColumn("valid_to", following).where(F.col("op") == UPSERT).select(
        "seq", F.col("received_at").alias("valid_from"), "valid_to", *INCIDENT_NAMES)


def apply_latest(target: DataFrame, latest: DataFrame, key: str = "id") -> DataFrame:
    """Merge latest-per-id messages into an incident table.

    Target rows whose id has a message are replaced by that message when it
    is an upsert and removed when it is a delete; all other rows, repeats
    included, stay as they are. The anti join is planned by Spark: adaptive
    execution broadcasts the id set when its measured size is small and
    otherwise shuffles both sides, splitting skewed ids.
    """
    touched = latest.select(key)
    kept = target.join(touched, key, "left_anti")
    upserts = latest.where(F.col("op") == UPSERT).select(*target.columns)
    return kept.unionByName(upserts)


def upsert_current(target: DataFrame, feed: DataFrame, key: str = "id") -> DataFrame:
    """The incident table after applying the whole feed."""
    latest = latest_per_id(feed.select(*MESSAGE_COLUMNS, *INCIDENT_NAMES), key)
    return apply_latest(target.select(*INCIDENT_NAMES), latest, key)
