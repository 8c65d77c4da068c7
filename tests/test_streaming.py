"""Streams fed in two rounds with a stop in between must equal the batch jobs."""

import os
import shutil
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quaywise.plans import history, music, schemas, traffic
from quaywise.streaming import keyed_history, listening_sessions, songplays, staging, station_traffic
from quaywise.streaming.common import file_stream
from tests.oracle import assert_same_rows, normalized


def _ordered_files(df, folder, parts):
    """Write ``df`` in row order as ``parts`` files and return them first to last."""
    (df.withColumn("_row", F.monotonically_increasing_id())
     .repartitionByRange(parts, "_row").sortWithinPartitions("_row").drop("_row")
     .write.parquet(folder))
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def _feed(files, watched, offset):
    os.makedirs(watched, exist_ok=True)
    base = time.time() - 1000
    for i, f in enumerate(files):
        target = os.path.join(watched, f"{offset + i:04d}.parquet")
        shutil.copyfile(f, target)
        os.utime(target, (base + offset + i, base + offset + i))


def _two_rounds(files, watched, start):
    half = len(files) // 2
    _feed(files[:half], watched, 0)
    start().awaitTermination()
    _feed(files[half:], watched, half)
    start().awaitTermination()


@pytest.fixture
def run_dir(scratch, request):
    path = os.path.join(scratch, request.node.name)
    os.makedirs(path)
    return path


def test_station_traffic_stream_equals_batch(spark, sf_tiny, run_dir):
    trips = spark.read.parquet(f"{sf_tiny}/trips.parquet")
    files = _ordered_files(trips, f"{run_dir}/parts", 4)
    spark.sql("CREATE DATABASE IF NOT EXISTS s_traffic")
    watched = f"{run_dir}/in"
    _two_rounds(files, watched, lambda: station_traffic.station_traffic_stream(
        file_stream(spark, watched, schemas.TRIPS, max_files_per_trigger=1), "s_traffic.station_traffic",
        f"{run_dir}/tables", f"{run_dir}/ckpt"))
    got = normalized(spark.table("s_traffic.station_traffic").collect())
    assert got == normalized(traffic.station_traffic(trips).collect())


def test_station_traffic_stream_updates_its_state_once_a_batch(spark, run_dir):
    # Made-up trips for the test: repeated ones, NULL stations and names, a renamed station.
    trips = [(1, "A", 2), (1, "A", 2), (1, "A2", 1), (2, None, 1), (None, "N", 1), (3, "C", None), (None, None, None)]
    rows = spark.createDataFrame(trips, "from_station_id INT, from_station_name STRING, to_station_id INT")
    counts = {("dep", a, name) for a, name, _ in trips} | {("arr", b, None) for *_, b in trips}
    spark.sql("CREATE DATABASE IF NOT EXISTS s_state")
    for n in (1, 2):
        rows.coalesce(1).write.mode("append").parquet(f"{run_dir}/in")
        query = station_traffic.station_traffic_stream(
            file_stream(spark, f"{run_dir}/in", rows.schema), "s_state.traffic", f"{run_dir}/tables", f"{run_dir}/ckpt")
        query.awaitTermination()
        updated = [p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["numInputRows"]]
        assert updated == [len(counts)]
        spark.catalog.refreshTable("s_state.traffic")  # published from the stream's own session
        assert normalized(spark.table("s_state.traffic").collect()) == normalized(
            [(1, "A", 3 * n, 3 * n), (1, "A2", 3 * n, 3 * n), (2, None, n, 2 * n)])


def test_station_traffic_adds_up_only_departures(spark):
    # Made-up counts for the test: a renamed station, NULL stations and names, one that only sends or receives.
    counts = spark.createDataFrame(
        [(1, "dep", "A", 2), (1, "dep", "A2", 3), (1, "dep", None, 1), (1, "arr", None, 4), (2, "dep", "B", 1),
         (3, "arr", None, 1), (None, "dep", "N", 1), (None, "arr", None, 1)],
        "station_id INT, kind STRING, station_name STRING, n BIGINT")
    rows = station_traffic.traffic_from_running_counts(counts)
    assert normalized(rows.collect()) == normalized([(1, "A", 6, 4), (1, "A2", 6, 4), (1, None, 6, 4)])
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Aggregate ") == 1


def test_keyed_history_stream_equals_batch_and_replay_is_harmless(spark, sf_tiny, run_dir):
    events = spark.read.parquet(f"{sf_tiny}/play_log.parquet")
    files = _ordered_files(events, f"{run_dir}/parts", 4)
    spark.sql("CREATE DATABASE IF NOT EXISTS s_hist")
    table, watched = "s_hist.event_table", f"{run_dir}/in"
    _two_rounds(files, watched, lambda: keyed_history.keyed_history_stream(
        file_stream(spark, watched, schemas.STAGING_EVENTS, max_files_per_trigger=1), table, f"{run_dir}/tables",
        f"{run_dir}/ckpt"))
    want = normalized(history.keyed_history(history.history_rows(events))[0].collect())
    assert normalized(keyed_history.keyed_history_rows(spark, table).collect()) == want
    # Replaying a batch (as after a crash before the commit) changes nothing.
    keyed_history.merge_history_batch(spark, spark.read.parquet(files[0]), table, f"{run_dir}/tables")
    assert normalized(keyed_history.keyed_history_rows(spark, table).collect()) == want


def test_songplays_stream_numbers_across_batches(spark, sf_tiny, run_dir):
    events = spark.read.parquet(f"{sf_tiny}/play_log.parquet")
    songs = spark.read.parquet(f"{sf_tiny}/song_catalog.parquet")
    files = _ordered_files(events, f"{run_dir}/parts", 4)
    spark.sql("CREATE DATABASE IF NOT EXISTS s_plays")
    table, watched = "s_plays.songplays_table", f"{run_dir}/in"
    _two_rounds(files, watched, lambda: songplays.songplays_stream(
        file_stream(spark, watched, schemas.STAGING_EVENTS, max_files_per_trigger=1), songs, table,
        f"{run_dir}/fact", f"{run_dir}/ckpt"))
    got = songplays.songplay_table_rows(spark, table)
    ids = sorted(r[0] for r in got.select("songplay_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    want = music.songplays_fact(events, songs).drop("songplay_id")
    assert normalized(got.drop("songplay_id").collect()) == normalized(want.collect())


def test_log_staging_stream_loads_each_file_once(spark, sf_tiny, run_dir):
    events = spark.read.parquet(f"{sf_tiny}/play_log.parquet")
    lines = events.select(F.to_json(F.struct(*events.columns)).alias("value"))
    (lines.withColumn("_row", F.monotonically_increasing_id())
     .repartitionByRange(4, "_row").sortWithinPartitions("_row").drop("_row")
     .write.text(f"{run_dir}/parts"))
    files = sorted(os.path.join(f"{run_dir}/parts", f)
                   for f in os.listdir(f"{run_dir}/parts") if f.endswith(".txt"))
    spark.sql("CREATE DATABASE IF NOT EXISTS s_stage")
    table, watched = "s_stage.staging_events", f"{run_dir}/in"
    half = len(files) // 2
    for part, offset in ((files[:half], 0), (files[half:], half)):
        os.makedirs(watched, exist_ok=True)
        for i, f in enumerate(part):
            shutil.copyfile(f, os.path.join(watched, f"{offset + i:04d}.json"))
        staging.log_staging_stream(spark, watched, table, f"{run_dir}/staging",
                                   f"{run_dir}/ckpt").awaitTermination()
    got = staging.staged_rows(spark, table)
    assert got.columns == schemas.STAGING_EVENTS.fieldNames()
    assert normalized(got.collect()) == normalized(events.collect())


def test_log_staging_stream_reads_each_line_once(spark, run_dir):
    # Made-up log lines for the test: repeated, empty and blank ones, missing and NULL fields.
    lines = ['{"userId": 7, "page": "Home"}'] * 2 + ['{"userId": null}', "{}", "", " ", '{"userId": "", "song": ""}']
    os.makedirs(f"{run_dir}/in")
    for name in "abcdefgh":
        with open(f"{run_dir}/in/{name}.json", "w") as f:
            f.write("\n".join(lines) + "\n")
    spark.sql("CREATE DATABASE IF NOT EXISTS s_once")

    def run():
        query = staging.log_staging_stream(spark, f"{run_dir}/in", "s_once.events", f"{run_dir}/staging", f"{run_dir}/ckpt")
        query.awaitTermination()
        return query

    assert sum(p["numInputRows"] for p in run().recentProgress) == 8 * len(lines)
    got = staging.staged_rows(spark, "s_once.events").select("userId", "page", "song").collect()
    assert normalized(got) == normalized(8 * [(7, "Home", None), (7, "Home", None), (None, None, None),
                                              (None, None, None), (None, None, "")])
    with open(f"{run_dir}/in/broken.json", "w") as f:  # cut off on purpose
        f.write('{"userId": 8}\n{"userId": 9\n')
    with pytest.raises(StreamingQueryException, match="broken.json"):
        run()
    assert staging.staged_rows(spark, "s_once.events").count() == 40


def test_sessions_do_not_depend_on_the_order_of_plays(spark, sf_tiny, odd_dir, run_dir):
    for folder in (sf_tiny, odd_dir):
        assert_same_rows(listening_sessions.listening_sessions(spark.read.parquet(f"{folder}/play_log.parquet")),
                         listening_sessions.LISTENING_SESSIONS, folder)
    events = spark.read.parquet(f"{sf_tiny}/play_log.parquet")
    spark.sql("CREATE DATABASE IF NOT EXISTS s_sessions")
    parts = [events.where(F.pmod(F.xxhash64("ts", "userId"), F.lit(16)).between(*b)) for b in ((0, 9), (10, 14), (15, 15))]
    for batch in (*parts, *parts, events.limit(0)):  # plays of all times in each, and every batch twice
        listening_sessions.merge_session_batch(spark, batch, "s_sessions", run_dir)
    got = listening_sessions.stored_sessions(spark, "s_sessions")
    assert normalized(got.collect()) == normalized(listening_sessions.listening_sessions(events).collect())
