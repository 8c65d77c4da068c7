"""Listening sessions kept current while the event log arrives as a stream.

A session is a run of one listener's plays, each at most half an hour after the one before.
Plays may arrive days late and join two sessions, so no watermark closes them. Instead a
micro-batch turns its own plays into runs and adds these to the stored ones; runs that
touch are one session, in whatever order they came. Plays are stored as well, so that one
that was logged twice, or a batch that runs again after a restart, counts once. Both tables
change at the same moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaywise.functions.time import epoch_ms_to_timestamp
from quaywise.plans.music import song_plays
from quaywise.sinks.releases import Releases
from quaywise.streaming.changes import gather_changes
from quaywise.streaming.common import start

PAUSE_MS = 30 * 60 * 1000
PLAY = ["user_id", "ts", "session_id", "item"]
RUN = ["user_id", "first_ts", "last_ts", "plays"]


def distinct_plays(events: DataFrame) -> DataFrame:
    """Plays with a listener and a time; log rows that agree in ``PLAY`` are one play."""
    return song_plays(events).where("userId IS NOT NULL AND ts IS NOT NULL").select(
        F.col("userId").cast("long").alias("user_id"), F.col("ts").cast("long"),
        F.col("sessionId").cast("long").alias("session_id"), F.col("itemInSession").cast("int").alias("item")).distinct()


def play_runs(plays: DataFrame) -> DataFrame:
    """Plays counted per listener and half-hour of the clock, which no pause can part.

    A listener that holds much of the log comes out of this as one row per half-hour.
    """
    half_hour = F.floor(F.col("ts") / PAUSE_MS)
    return plays.groupBy("user_id", half_hour.alias("part")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("plays")).select(*RUN)


def joined_runs(runs: DataFrame) -> DataFrame:
    """Runs of a listener that overlap or follow within the pause, as one run."""
    in_time = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    earlier = F.max("last_ts").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first_ts") <= earlier + PAUSE_MS, 0).otherwise(1)
    return (runs.withColumn("starts", starts).withColumn("nth", F.sum("starts").over(
        in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("user_id", "nth").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                                       F.sum("plays").alias("plays")).select(*RUN))


def session_rows(runs: DataFrame) -> DataFrame:
    return joined_runs(runs).select(
        "user_id", epoch_ms_to_timestamp("first_ts").alias("session_start"),
        epoch_ms_to_timestamp("last_ts").alias("session_end"), "plays")


def listening_sessions(events: DataFrame) -> DataFrame:
    """All sessions of an event log that is complete."""
    return session_rows(play_runs(distinct_plays(events)))


def merge_session_batch(spark: SparkSession, batch: DataFrame, database: str, root: str) -> None:
    """Add a batch of log events to the stored plays and runs. Adding it twice changes nothing."""
    releases = Releases(spark, database, root)
    since = releases.current()
    plays = spark.read.parquet(releases.write("known_plays", distinct_plays(batch)))
    releases.declare("known_plays", plays.schema)
    releases.declare("session_runs", play_runs(plays).schema)
    low, high = plays.agg(F.min("ts"), F.max("ts")).first()
    if low is None:
        return
    known = spark.table(f"{database}.known_plays").where(F.col("ts").between(low, high)).alias("k")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"k.{c}")) for c in PLAY]
    new_path = releases.write("known_plays", plays.alias("p").join(known, same, "left_anti"))
    new = spark.read.schema(plays.schema).parquet(new_path)
    if new.isEmpty():
        return
    runs, merged_runs = gather_changes(
        releases, "session_runs", releases.write("session_runs", joined_runs(play_runs(new))), joined_runs)
    # Sorted by time, so that looking for known plays skips files of other times.
    plays_path, merged_plays = gather_changes(
        releases, "known_plays", new_path, lambda rows: rows.repartitionByRange("ts", "user_id").sortWithinPartitions("ts"))
    releases.publish({}, {"known_plays": plays_path, "session_runs": runs}, since,
                     {"known_plays": merged_plays, "session_runs": merged_runs})


def listening_session_stream(events: DataFrame, database: str, root: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keep the sessions of ``database`` current with the log events that arrive."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_session_batch(batch.sparkSession, batch, database, root)

    return start(events, merge, checkpoint, available_now=available_now)


def stored_sessions(spark: SparkSession, database: str) -> DataFrame:
    return session_rows(spark.table(f"{database}.session_runs"))


LISTENING_SESSIONS = """
WITH plays AS (SELECT DISTINCT userId, ts, sessionId, itemInSession FROM play_log
               WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT userId, ts, CASE WHEN ts - lag(ts) OVER w <= 1800000 THEN 0 ELSE 1 END AS starts
           FROM plays WINDOW w AS (PARTITION BY userId ORDER BY ts)),
numbered AS (SELECT userId, ts, sum(starts) OVER (PARTITION BY userId ORDER BY ts RANGE UNBOUNDED PRECEDING) AS nth
             FROM marked)
SELECT CAST(userId AS BIGINT) AS user_id, make_timestamp(min(ts) * 1000) AS session_start,
       make_timestamp(max(ts) * 1000) AS session_end, count(*) AS plays
FROM numbered GROUP BY userId, nth
"""
