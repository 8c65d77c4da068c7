"""Music star schema: staged event log and song catalogue to one fact and four dimensions.

The fact joins song plays to the catalogue on exact title and artist name and
numbers the rows gap-free in time order. Dimensions keep one row per key by an
explicit "latest" or "lowest" rule (reduced per key on each map task before
the shuffle, so the shop-radio listener that holds a tenth of the log is no
hot spot); the ``*_literal`` forms keep every inserted row. The warehouse job
stages both inputs once, writes every table to a new version folder, checks
the declared NOT NULL and primary-key rules on what it wrote, then switches all
five tables at once.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quaywise.functions.casting import cast_to_schema
from quaywise.functions.time import calendar_parts, epoch_ms_to_second
from quaywise.operators.constraints import table_violations, violation_report
from quaywise.operators.numbering import global_row_number, next_key_start
from quaywise.operators.pick import greatest_per_key, smallest_per_key
from quaywise.plans import logs, schemas
from quaywise.plans.concurrent import run_all
from quaywise.session import new_run_dir
from quaywise.sinks.releases import Releases
from quaywise.sinks.tables import (
    append_from_version,
    batch_name,
    create_table,
    drop_table,
    run_database,
    new_version_path,
    publish_table,
    use_namespace,
    write_version,
)
from quaywise.sources.tables import parquet_table

log = logging.getLogger(__name__)

LOADED_BATCHES = "batch string"

# Events at or after this moment (epoch ms of 2026-01-01 00:00:00 UTC), or with
# no time, form the later batch of the incremental jobs.
INCREMENTAL_CUTOFF_MS = 1767225600000

SONGPLAY_ORDER = ["start_time", "user_id", "session_id", "itemInSession", "song_id",
                  "level", "artist_id", "location", "user_agent"]
SONGPLAY_COLUMNS = [f.name for f in schemas.SONGPLAYS.fields]

TABLES = ["songplays_table", "user_table", "song_table", "artist_table", "time_table"]
DECLARED = {"staging_events": schemas.STAGING_EVENTS, "staging_songs": schemas.STAGING_SONGS,
            "songplays_table": schemas.SONGPLAYS, "user_table": schemas.USERS, "song_table": schemas.SONGS,
            "artist_table": schemas.ARTISTS, "time_table": schemas.TIMES}


def song_plays(events: DataFrame) -> DataFrame:
    """Rows that record a song being played."""
    return events.where(F.col("page") == "NextSong")


def songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Unnumbered fact rows: each play paired with every exactly matching catalogue row.

    Matching is exact (case, spaces and Unicode form count); NULL never
    matches, and repeated rows on either side multiply.
    """
    plays = song_plays(events).select(
        "song", "artist", "ts", "userId", "sessionId", "itemInSession", "level",
        "location", "userAgent")
    catalogue = songs.select("title", "artist_name", "song_id", "artist_id")
    joined = plays.join(catalogue, (plays.song == catalogue.title)
                        & (plays.artist == catalogue.artist_name), "inner")
    return joined.select(
        epoch_ms_to_second("ts").alias("start_time"),
        F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), "itemInSession")


def number_songplays(rows: DataFrame, start: int = 1) -> DataFrame:
    """Serial ids in time, user, session, item and song order, then the other columns."""
    numbered = global_row_number(rows, SONGPLAY_ORDER, "songplay_id", start=start,
                                 keep=SONGPLAY_COLUMNS[1:])
    return numbered.select(*SONGPLAY_COLUMNS)


def songplays_fact(events: DataFrame, songs: DataFrame, start: int = 1) -> DataFrame:
    """Song-play fact: one numbered row per play and matching catalogue entry."""
    return number_songplays(songplay_rows(events, songs), start)


def users_dim_literal(events: DataFrame) -> DataFrame:
    """One user row per event that has a user, as a plain insert would make."""
    return events.where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level")


USER_ORDER = ["ts", "sessionId", "itemInSession", "level", "firstName", "lastName", "gender"]


def users_latest(events: DataFrame) -> DataFrame:
    """Per listener, the latest event's columns plus the (ts, session, item) it came from."""
    users = events.where(F.col("userId").isNotNull())
    latest = greatest_per_key(users, ["userId"], USER_ORDER, [])
    return latest.select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
        F.col("ts").alias("last_ts"), F.col("sessionId").alias("last_session_id"),
        F.col("itemInSession").alias("last_item_in_session"))


def users_dim(events: DataFrame) -> DataFrame:
    """One row per listener with the latest (ts, session, item) event's name, gender and level."""
    return users_latest(events).select(*schemas.USERS.fieldNames())


def merge_users(stored: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Fold a later batch into a stored ``users_latest`` table; the later event wins.

    Comparing the full ordering makes the merge equal to a rebuild over all
    events, even when the batch holds late, older events.
    """
    order = ["last_ts", "last_session_id", "last_item_in_session", "level",
             "first_name", "last_name", "gender"]
    cols = stored.columns
    merged = stored.unionByName(users_latest(batch_events).select(*cols))
    return greatest_per_key(merged, ["user_id"], order, []).select(*cols)


def songs_dim_literal(songs: DataFrame) -> DataFrame:
    return songs.select("song_id", "title", "artist_id", "year", "duration")


def songs_dim(songs: DataFrame) -> DataFrame:
    """One row per song id: the catalogue row greatest in (year, title, artist, duration)."""
    rows = songs_dim_literal(songs).where(F.col("song_id").isNotNull())
    return greatest_per_key(rows, ["song_id"], ["year", "title", "artist_id", "duration"], []) \
        .select(*schemas.SONGS.fieldNames())


def artists_dim_literal(songs: DataFrame) -> DataFrame:
    return songs.select("artist_id", F.col("artist_name").alias("name"),
                        F.col("artist_location").alias("location"),
                        F.col("artist_latitude").alias("latitude"),
                        F.col("artist_longitude").alias("longitude"))


def artists_dim(songs: DataFrame) -> DataFrame:
    """One row per artist id, described by the artist's lowest song id (NULLs last)."""
    rows = songs.where(F.col("artist_id").isNotNull())
    picked = smallest_per_key(rows, ["artist_id"],
                              ["song_id", "artist_name", "artist_location",
                               "artist_latitude", "artist_longitude"], [])
    return artists_dim_literal(picked)


def _time_parts(seconds: DataFrame) -> DataFrame:
    parts = calendar_parts("start_time")
    return seconds.select("start_time", *[c.alias(n) for n, c in parts.items()])


def time_dim_literal(events: DataFrame) -> DataFrame:
    """One time row per timed event, repeated seconds kept."""
    timed = events.where(F.col("ts").isNotNull())
    return _time_parts(timed.select(epoch_ms_to_second("ts").alias("start_time")))


def time_dim(events: DataFrame) -> DataFrame:
    """One row per distinct event second, with calendar parts."""
    timed = events.where(F.col("ts").isNotNull())
    seconds = timed.select(epoch_ms_to_second("ts").alias("start_time")).distinct()
    return _time_parts(seconds)


def new_seconds(stored: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Time rows for the batch's seconds that the stored dimension lacks.

    Only stored seconds inside the batch's time range can collide, so the
    stored side is first cut to that range (a filter the Parquet scan applies)
    and the anti-join compares the overlap, not the whole dimension.
    """
    batch = time_dim(batch_events)
    low, high = batch_events.agg(F.min("ts"), F.max("ts")).collect()[0]
    if low is None:
        return batch
    overlap = stored.select("start_time").where(F.col("start_time").between(
        epoch_ms_to_second(F.lit(low)), epoch_ms_to_second(F.lit(high))))
    return batch.join(overlap, "start_time", "left_anti")


def music_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts of declared NOT NULL and primary-key violations in the five tables."""
    return violation_report([
        table_violations(tables["songplays_table"], "songplays_table", ["start_time", "user_id", "level"],
                         ["songplay_id"]),
        table_violations(tables["user_table"], "user_table", ["first_name", "last_name", "level"], ["user_id"]),
        table_violations(tables["song_table"], "song_table", ["title", "artist_id"], ["song_id"]),
        table_violations(tables["artist_table"], "artist_table", ["name"], ["artist_id"]),
        table_violations(tables["time_table"], "time_table", [], ["start_time"]),
    ])


@dataclass
class WarehouseRun:
    """What a warehouse run published: row counts per table and broken rules."""

    counts: DataFrame
    violations: DataFrame


def _counts(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    found = run_all({n: (lambda n=n: spark.table(f"{database}.{n}").count()) for n in names})
    return spark.createDataFrame([(n, found[n]) for n in names], "table_name string, row_count bigint")


def stage_music_inputs(spark: SparkSession, events: DataFrame, songs: DataFrame,
                       database: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Write both staging tables once with their declared types and read them back."""
    use_namespace(spark, database)
    run_all({
        "events": lambda: publish_table(spark, cast_to_schema(events, schemas.STAGING_EVENTS),
                                        f"{database}.staging_events", root),
        "songs": lambda: publish_table(spark, cast_to_schema(songs, schemas.STAGING_SONGS),
                                       f"{database}.staging_songs", root),
    })
    return spark.table(f"{database}.staging_events"), spark.table(f"{database}.staging_songs")


def music_warehouse(spark: SparkSession, events: DataFrame, songs: DataFrame,
                    database: str, root: str, strict: bool = False) -> WarehouseRun:
    """Stage both inputs, then build and publish the fact and four dimensions."""
    staged_events, staged_songs = stage_music_inputs(spark, events, songs, database, root)
    return publish_star(spark, staged_events, staged_songs, database, root, strict)


def publish_star(spark: SparkSession, staged_events: DataFrame, staged_songs: DataFrame,
                 database: str, root: str, strict: bool = False) -> WarehouseRun:
    """Build the fact and four dimensions from the staging tables, check, then publish.

    Each table is written to a new version folder and checked there; only then
    do readers see the new tables, all at once, so a failure anywhere leaves the
    previous ones. With ``strict`` a broken rule stops the publication.
    Re-running over the same inputs publishes the same rows and ids.
    """
    built = {
        "songplays_table": songplays_fact(staged_events, staged_songs),
        "user_state": users_latest(staged_events),
        "song_table": songs_dim(staged_songs),
        "artist_table": artists_dim(staged_songs),
        "time_table": time_dim(staged_events),
    }
    written = {name: new_version_path(root, f"{database}.{name}") for name in built}
    rows = {name: Observation(f"rows_{name}") for name in built}
    run_all({name: (lambda name=name: write_version(
        built[name].observe(rows[name], F.count(F.lit(1)).alias("n")), written[name]))
        for name in built})
    # The published users are the declared columns of the state that later batches merge into.
    releases = Releases(spark, database, root)
    written["user_table"] = releases.write(
        "user_table", spark.read.parquet(written["user_state"]).select(*schemas.USERS.fieldNames()))
    rows["user_table"] = rows["user_state"]
    stored = {n: spark.read.parquet(p) for n, p in written.items()}
    violations = music_checks({name: stored[name] for name in TABLES})
    found = violations.collect()
    for rule in found:
        log.warning("%s.%s: %d rows break %s", rule["table_name"], rule["column_name"], rule["violations"],
                    rule["rule"])
    if strict and found:
        raise ValueError(f"constraint violations: {found}")
    written["loaded_batches"] = releases.write("loaded_batches", spark.createDataFrame([], LOADED_BATCHES))
    releases.publish(written)
    counts = spark.createDataFrame([(n, int(rows[n].get["n"])) for n in TABLES],
                                   "table_name string, row_count bigint")
    return WarehouseRun(counts, spark.createDataFrame(found, violations.schema))


def reload_music_files(spark: SparkSession, events_path: str, songs_path: str,
                       database: str, root: str) -> DataFrame:
    """Reset all tables and load them from two folders of JSON files.

    Both folders are read with everything nested in them. Returns the rows of each table
    and how often they break a declared rule; such rows are reported, not removed.
    """
    use_namespace(spark, database)
    releases = Releases(spark, database, root)
    releases.reset(["user_state", "loaded_batches", *TABLES])
    for name, schema in DECLARED.items():
        if name in TABLES:
            releases.declare(name, schema)
        else:
            drop_table(spark, f"{database}.{name}")
            create_table(spark, f"{database}.{name}", schema, new_version_path(root, name))
    events = logs.stage_log_events(spark, events_path, f"{database}.staging_events", root)
    songs = logs.stage_song_catalog(spark, songs_path, f"{database}.staging_songs", root)
    broken = publish_star(spark, events, songs, database, root).violations
    per_table = broken.groupBy("table_name").agg(F.sum("violations").alias("violations"))
    return _counts(spark, database, list(DECLARED)).join(per_table, "table_name", "left").select(
        "table_name", "row_count", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))


def music_warehouse_incremental(spark: SparkSession, batch_events: DataFrame,
                                database: str, root: str) -> DataFrame:
    """Fold a later batch of log events into the five published tables.

    Plays are added with ids continuing after the stored maximum, listeners are merged so
    the later event wins, new seconds are added, and songs and artists stay as they are.
    Readers see all of it at once. Until then nothing counts as stored, so a batch that
    failed leaves no gap in the ids and can be loaded again, also after other batches. A
    batch is known by the hash of its rows; one that was loaded before changes nothing.
    """
    db = database
    releases = Releases(spark, database, root)
    since = releases.current()
    batch = spark.read.parquet(releases.write("staging_batch", cast_to_schema(batch_events, schemas.STAGING_EVENTS)))
    name = batch_name(batch)
    if spark.table(f"{db}.loaded_batches").where(F.col("batch") == name).first():
        return _counts(spark, db, TABLES)
    start = next_key_start(spark.table(f"{db}.songplays_table"), "songplay_id")
    written = run_all({
        "songplays_table": lambda: releases.write(
            "songplays_table", songplays_fact(batch, spark.table(f"{db}.staging_songs"), start)),
        "user_state": lambda: releases.write("user_state", merge_users(spark.table(f"{db}.user_state"), batch)),
        "time_table": lambda: releases.write("time_table", new_seconds(spark.table(f"{db}.time_table"), batch)),
        "loaded_batches": lambda: releases.write("loaded_batches", spark.createDataFrame([(name,)], LOADED_BATCHES)),
    })
    replaced = {"user_state": written.pop("user_state")}
    replaced["user_table"] = releases.write(
        "user_table", spark.read.parquet(replaced["user_state"]).select(*schemas.USERS.fieldNames()))
    releases.publish(replaced, written, since)
    return _counts(spark, db, TABLES)


# Jobs over a folder that holds the event log (play_log) and the song
# catalogue (song_catalog) as Parquet tables.

def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return parquet_table(spark, source_dir, "play_log"), parquet_table(spark, source_dir, "song_catalog")


def songplays_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = _inputs(spark, source_dir)
    return songplays_fact(events, songs)


def users_dim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return users_dim(parquet_table(spark, source_dir, "play_log"))


def users_dim_literal_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return users_dim_literal(parquet_table(spark, source_dir, "play_log"))


def songs_dim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return songs_dim(parquet_table(spark, source_dir, "song_catalog"))


def songs_dim_literal_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return songs_dim_literal(parquet_table(spark, source_dir, "song_catalog"))


def artists_dim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return artists_dim(parquet_table(spark, source_dir, "song_catalog"))


def artists_dim_literal_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return artists_dim_literal(parquet_table(spark, source_dir, "song_catalog"))


def time_dim_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_dim(parquet_table(spark, source_dir, "play_log"))


def time_dim_literal_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_dim_literal(parquet_table(spark, source_dir, "play_log"))


def music_constraint_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = _inputs(spark, source_dir)
    return music_checks({
        "songplays_table": songplays_fact(events, songs),
        "user_table": users_dim(events),
        "song_table": songs_dim(songs),
        "artist_table": artists_dim(songs),
        "time_table": time_dim(events),
    })


def _before(events: DataFrame) -> DataFrame:
    return events.where(F.col("ts") < INCREMENTAL_CUTOFF_MS)


def _after(events: DataFrame) -> DataFrame:
    return events.where((F.col("ts") >= INCREMENTAL_CUTOFF_MS) | F.col("ts").isNull())


def music_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = _inputs(spark, source_dir)
    database = run_database(spark, "music")
    return music_warehouse(spark, events, songs, database, new_run_dir(spark, "music")).counts


def music_warehouse_incremental_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = _inputs(spark, source_dir)
    database = run_database(spark, "music")
    root = new_run_dir(spark, "music")
    music_warehouse(spark, _before(events), songs, database, root)
    return music_warehouse_incremental(spark, _after(events), database, root)


def songplays_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact over earlier plays, then append the later plays with continuing ids."""
    events, songs = _inputs(spark, source_dir)
    database = run_database(spark, "music")
    root = new_run_dir(spark, "music")
    table = f"{database}.songplays_table"
    publish_table(spark, songplays_fact(_before(events), songs), table, root)
    later = songplays_fact(_after(events), songs,
                           start=next_key_start(spark.table(table), "songplay_id"))
    path = new_version_path(root, f"{table}_batch")
    write_version(later, path)
    append_from_version(spark, table, path)
    return spark.table(table)


def users_dim_incremental_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events = parquet_table(spark, source_dir, "play_log")
    database = run_database(spark, "music")
    root = new_run_dir(spark, "music")
    table = f"{database}.user_table"
    publish_table(spark, users_latest(_before(events)), table, root)
    publish_table(spark, merge_users(spark.table(table), _after(events)), table, root)
    return spark.table(table).select(*schemas.USERS.fieldNames())


def time_dim_incremental_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events = parquet_table(spark, source_dir, "play_log")
    database = run_database(spark, "music")
    root = new_run_dir(spark, "music")
    table = f"{database}.time_table"
    publish_table(spark, time_dim(_before(events)), table, root)
    path = new_version_path(root, f"{table}_batch")
    write_version(new_seconds(spark.table(table), _after(events)), path)
    append_from_version(spark, table, path)
    return spark.table(table)
