"""Published tables, streams and loads stay complete when settings, columns or files change.

Rows and JSON lines here are made up for the tests.
"""

import os
import shutil
import tempfile
import time
import uuid

import pytest
from pyspark.sql import functions as F

from quaywise.operators.profile import infer_text_types
from quaywise.plans import history, music, schemas, traffic
from quaywise.sinks.tables import publish_table, use_namespace
from quaywise.sources.files import file_inventory
from quaywise.streaming.staging import log_staging_stream, staged_rows


@pytest.fixture
def place(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    use_namespace(spark, name, location=f"{scratch}/{name}")
    return name, f"{scratch}/{name}_root"


def test_republishing_with_more_buckets_keeps_all_rows(spark, place):
    db, root = place
    rows = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    publish_table(spark, rows, f"{db}.t", root, ["k"], ["k"], 4)
    path = publish_table(spark, rows.repartition(6), f"{db}.t", root, ["k"], ["k"], 16)
    assert spark.table(f"{db}.t").count() == 1000
    assert all(spark.table(f"{db}.t").where(F.col("k") == k).count() == 1 for k in (0, 17, 999))
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) <= 4


def test_replacing_a_table_with_other_columns(spark, place):
    db, root = place
    publish_table(spark, spark.sql("SELECT 1 AS x"), f"{db}.t", root)
    publish_table(spark, spark.sql("SELECT 'a' AS y, 2 AS w"), f"{db}.t", root)
    assert [tuple(r) for r in spark.table(f"{db}.t").collect()] == [("a", 2)]


def test_reloading_history_after_the_partition_setting_changed(spark, place, sf_tiny):
    db, root = place
    plays = history.history_rows(spark.read.parquet(f"{sf_tiny}/play_log.parquet"))
    n = history.load_keyed_history(spark, plays, f"{db}.h", root, 4).count()
    assert history.load_keyed_history(spark, plays, f"{db}.h", root, 16).count() == n


def test_stream_reads_nested_and_old_files_and_a_second_stream_adds_rows(spark, place, tmp_path):
    db, root = place
    for sub, age in (("a.json", 0), ("2025/11/b.json", 0), ("old.json", 40 * 86400)):
        path = tmp_path / "in" / sub
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text('{"userId": "39", "page": "Home"}\n')
        os.utime(path, (time.time() - age,) * 2)
    for run in ("one", "one", "two"):
        log_staging_stream(spark, str(tmp_path / "in"), f"{db}.s", f"{root}/s",
                           f"{root}/checkpoint-{run}").awaitTermination()
    assert staged_rows(spark, f"{db}.s").where("userId = 39").count() == 6


def test_music_warehouse_matches_its_dimensions_and_a_batch_loads_once(spark, place, sf_tiny):
    db, root = place
    events, songs = (spark.read.parquet(f"{sf_tiny}/{t}.parquet") for t in ("play_log", "song_catalog"))
    cutoff = F.col("ts") < music.INCREMENTAL_CUTOFF_MS
    music.music_warehouse(spark, events.where(cutoff), songs, db, root)
    assert spark.table(f"{db}.user_table").columns == schemas.USERS.fieldNames()
    later = events.where(~F.coalesce(cutoff, F.lit(False)))
    counts = music.music_warehouse_incremental(spark, later, db, root).collect()
    assert music.music_warehouse_incremental(spark, later, db, root).collect() == counts
    for table, expected in (("user_table", music.users_dim(events)), ("time_table", music.time_dim(events)),
                            ("song_table", music.songs_dim(songs)), ("artist_table", music.artists_dim(songs)),
                            ("songplays_table", music.songplays_fact(events, songs))):
        got = spark.table(f"{db}.{table}")
        drop = "songplay_id"
        assert got.drop(drop).exceptAll(expected.drop(drop)).count() == 0
        assert got.count() == expected.count()


def test_manifest_of_a_relative_folder_hides_marked_names(spark):
    folder = tempfile.mkdtemp(prefix="inv-", dir=".")
    try:
        for name in ("d/a.json", "_x=1.json", ".b.json"):
            path = os.path.join(folder, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w") as f:
                f.write("{}")
        for root in (os.path.basename(folder), os.path.abspath(folder)):
            assert [r["relative_path"] for r in file_inventory(spark, root).collect()] == ["d/a.json"]
    finally:
        shutil.rmtree(folder)


def test_letters_after_digits_are_text(spark):
    df = spark.createDataFrame([("1d", "1.5", "2"), ("2f", "3e4", "")], "a string, b string, c string")
    assert [r["data_type"] for r in infer_text_types(df).orderBy("position").collect()] == ["string", "double", "int"]


def test_trip_names_with_doubled_quotes_load(spark, place, tmp_path):
    db, root = place
    header = ",".join(schemas.TRIPS.fieldNames())
    (tmp_path / "t.csv").write_text(
        f'{header}\n1,2025-05-01 10:00:00,2025-05-01 10:10:00,5,600.00,1,"The ""Loop"", N",2,B,,,\n')
    columns = schemas.TRIPS.fieldNames()
    loaded, rejected = traffic.load_trips(spark, str(tmp_path), f"{db}.trips", f"{root}/trips")
    row = loaded.first()
    assert rejected == 0 and 'The "Loop", N' in [row[c] for c in columns]
