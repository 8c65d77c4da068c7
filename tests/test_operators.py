import datetime
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quaywise.functions.time import calendar_parts, epoch_ms_to_second, epoch_ms_to_timestamp
from quaywise.operators.numbering import global_row_number, surrogate_key
from quaywise.operators.pick import greatest_per_key, smallest_per_key
from quaywise.operators.upsert import keyed_upsert, greatest_upsert, split_null_keys
from quaywise.plans import schemas
from quaywise.sinks.tables import create_table, insert_values, publish_table


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_numbering_equals_plain_window(spark, parts):
    rng = random.Random(parts)
    data = [(rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "b"]), rng.randint(0, 4))
            for _ in range(300)]
    df = spark.createDataFrame(data, "x int, y string, z int").repartition(parts)
    order = ["x", "y", "z"]
    got = global_row_number(df, order, "n", start=10, num_partitions=parts).collect()
    window = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    want = df.withColumn("n", F.row_number().over(window) + 9).collect()
    key = lambda r: r["n"]
    assert [tuple(r) for r in sorted(got, key=key)] == [tuple(r) for r in sorted(want, key=key)]


def test_numbering_of_empty_input(spark):
    df = spark.createDataFrame([], "x int")
    assert global_row_number(df, ["x"], "n").count() == 0


def test_pick_orders_nulls(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 2, "b"), (1, 2, "c"), (2, None, "z")],
                               "k int, o int, v string")
    hi = sorted(tuple(r) for r in greatest_per_key(df, ["k"], ["o"]).collect())
    lo = sorted(tuple(r) for r in smallest_per_key(df, ["k"], ["o"]).collect())
    assert hi == [(1, 2, "c"), (2, None, "z")]
    assert lo == [(1, 2, "b"), (2, None, "z")]


def test_epoch_conversions(spark):
    df = spark.createDataFrame([(1541121934796,), (999,), (None,), (-1,)], "ts long")
    got = df.select(epoch_ms_to_second("ts"), epoch_ms_to_timestamp("ts")).collect()
    assert got[0][0] == datetime.datetime(2018, 11, 2, 1, 25, 34)
    assert got[0][1] == datetime.datetime(2018, 11, 2, 1, 25, 34, 796000)
    assert got[1][0] == datetime.datetime(1970, 1, 1)
    assert got[2][0] is None
    assert got[3][0] == datetime.datetime(1969, 12, 31, 23, 59, 59)


def test_calendar_parts_edges(spark):
    df = spark.createDataFrame([("2018-12-31 23:59:59",), ("2017-01-01 00:00:00",),
                                ("2025-11-29 12:00:00",)], "t string")
    df = df.select(F.col("t").cast("timestamp_ntz").alias("t"))
    parts = calendar_parts("t")
    got = [tuple(r) for r in df.select(*parts.values()).collect()]
    # hour, day, ISO week, month, year, weekday (Sunday 0)
    assert got == [(23, 31, 1, 12, 2018, 1), (0, 1, 52, 1, 2017, 0), (12, 29, 48, 11, 2025, 6)]


def test_upserts(spark):
    cur = spark.createDataFrame([("a", 1, "old"), ("b", 1, "keep")], "k string, o int, v string")
    batch = spark.createDataFrame([("a", 0, "new"), ("c", 5, "add")], "k string, o int, v string")
    replaced = sorted(tuple(r) for r in keyed_upsert(cur, batch, ["k"]).collect())
    assert replaced == [("a", 0, "new"), ("b", 1, "keep"), ("c", 5, "add")]
    greatest = sorted(tuple(r) for r in greatest_upsert(cur, batch, ["k"], ["o"]).collect())
    assert greatest == [("a", 1, "old"), ("b", 1, "keep"), ("c", 5, "add")]
    again = sorted(tuple(r) for r in greatest_upsert(
        greatest_upsert(cur, batch, ["k"], ["o"]), batch, ["k"], ["o"]).collect())
    assert again == greatest
    ok, bad = split_null_keys(spark.createDataFrame([("a", 1), (None, 2)], "k string, o int"), ["k"])
    assert ok.count() == 1 and bad.count() == 1


def test_literal_rows_and_known_answer(spark, scratch):
    # Three made-up listening rows, and the known answer.
    rows = [("Paper Comets", "Slow Lantern", 201.5, 1, 338),
            ("O'Dell \"Trio\"", "50% Blue", 95.25, 2, 338),
            ("Harbour Lights", "Tin Roof Rain", 174.125, 3, 338),
            ("Faithless", "Music Matters (Mark Knight Dub)", 495.3073, 4, 338)]
    spark.sql("CREATE DATABASE IF NOT EXISTS lit")
    table = "lit.event_table"
    create_table(spark, table, schemas.columns(
        "artist STRING, song_title STRING, length FLOAT, itemInSession INT, sessionId BIGINT"),
        f"{scratch}/lit/event_table")
    insert_values(spark, table, ["artist", "song_title", "length", "itemInSession", "sessionId"], rows)
    got = spark.table(table).where("sessionId = 338 AND itemInSession = 4").collect()
    assert [(r.artist, r.song_title, round(r.length, 4)) for r in got] == \
        [("Faithless", "Music Matters (Mark Knight Dub)", 495.3073)]


def test_failed_publish_leaves_previous_table(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS pub")
    table, root = "pub.t", f"{scratch}/pub"
    publish_table(spark, spark.createDataFrame([(1,), (2,)], "x int"), table, root)
    bad = spark.createDataFrame([(1,), (0,)], "x int").select(
        F.when(F.col("x") == 0, F.raise_error(F.lit("write fails midway"))).otherwise(F.col("x")).alias("x"))
    with pytest.raises(Exception):
        publish_table(spark, bad, table, root)
    assert sorted(r.x for r in spark.table(table).collect()) == [1, 2]
    publish_table(spark, spark.createDataFrame([(3,)], "x int"), table, root)
    assert [r.x for r in spark.table(table).collect()] == [3]


def test_surrogate_keys_continue_after_existing(spark):
    existing = spark.createDataFrame([(1,), (7,)], "id long")
    batch = spark.createDataFrame([("b",), ("a",), (None,)], "v string")
    got = sorted((r["id"], r["v"]) for r in surrogate_key(batch, existing, "id", ["v"]).collect())
    assert got == [(8, "a"), (9, "b"), (10, None)]
    fresh = surrogate_key(batch, spark.createDataFrame([], "id long"), "id", ["v"])
    assert sorted(r["id"] for r in fresh.collect()) == [1, 2, 3]
