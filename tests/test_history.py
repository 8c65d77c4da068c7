import os

import pytest
from pyspark.sql import functions as F

from quaywise.plans import history, history_sql
from quaywise.sinks.tables import publish_table
from tests.oracle import assert_same_rows, normalized

CASES = [
    (history.load_keyed_history_job, history_sql.LOAD_KEYED_HISTORY),
    (history.load_keyed_history_items_job, history_sql.LOAD_KEYED_HISTORY_ITEMS),
    (history.load_keyed_history_by_title_job, history_sql.LOAD_KEYED_HISTORY_BY_TITLE),
    (history.song_at_session_item_job, history_sql.SONG_AT_SESSION_ITEM),
    (history.session_playlist_job, history_sql.SESSION_PLAYLIST),
    (history.song_listeners_job, history_sql.SONG_LISTENERS),
    (history.session_item_table_job, history_sql.SESSION_ITEM_TABLE),
    (history.user_session_table_job, history_sql.USER_SESSION_TABLE),
    (history.song_user_table_job, history_sql.SONG_USER_TABLE),
    (history.history_two_batch_upsert_job, history_sql.HISTORY_TWO_BATCH_UPSERT),
    (history.partial_upsert_history_job, history_sql.PARTIAL_UPSERT_HISTORY),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_queries_match_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_queries_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_session_playlist_is_in_play_order(spark, sf_small):
    items = [r[0] for r in history.session_playlist_job(spark, sf_small).collect()]
    assert items == sorted(items) and items


def _raw_rows(spark):
    # Made-up listening events for the test, including awkward text.
    rows = [
        ("Faithless", "Logged In", "Ann", "F", 4, "Lee", 495.3073, "paid", "Town, ST", "PUT",
         "NextSong", 1, 338, "Music Matters (Mark Knight Dub)", 200, 1000, 10),
        (" ", "Logged In", "Bo", "M", 5, "Ray", 1.5, "free", ' "quoted"\nline ', "PUT",
         "NextSong", 1, 338, 'Say "Hi", now', 200, 2000, 11),
        (None, "Logged In", "Cy", "M", 6, "Ng", None, "free", "X", "GET", "Home", 1, 338, None,
         200, 3000, 12),
        ("", "Logged In", "Di", "F", 7, "Oz", None, "free", "X", "GET", "Home", 1, 338, None,
         200, 4000, 13),
    ]
    from quaywise.plans import schemas
    return spark.createDataFrame(rows, schemas.RAW_HISTORY)


def test_consolidate_keeps_spaces_and_quotes(spark, scratch):
    raw = _raw_rows(spark)
    folder = f"{scratch}/raw_history"
    (raw.coalesce(1).write.option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(f"{folder}/a/b"))
    raw.limit(1).coalesce(1).write.option("header", "true").option("escape", '"').csv(f"{folder}/c")
    # A header-only file and a hidden file must not add rows.
    os.makedirs(f"{folder}/d", exist_ok=True)
    with open(f"{folder}/d/empty.csv", "w") as fh:
        fh.write(",".join(raw.columns) + "\n")
    with open(f"{folder}/d/.hidden.csv", "w") as fh:
        fh.write("x\nNotAnArtist\n")
    out = f"{scratch}/consolidated"
    got = history.consolidate_event_files(spark, folder, out)
    artists = sorted(r["artist"] for r in got.collect())
    assert artists == [" ", "Faithless", "Faithless"]
    row = got.where(F.col("artist") == " ").collect()[0]
    assert row["location"] == ' "quoted"\nline ' and row["song"] == 'Say "Hi", now'
    texts = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".csv"))
    assert texts.startswith('"artist","firstName"')
    assert history.consolidated_row_count(spark, out).collect()[0][0] == 3
    types = {r["column_name"]: r["data_type"] for r in history.infer_history_csv_types(spark, out).collect()}
    assert types["itemInSession"] == "int" and types["length"] == "double"
    assert types["sessionId"] == "int" and types["artist"] == "string"


def test_known_answer_session_338_item_4(spark):
    hist = history.history_rows(_raw_rows(spark).withColumn("userAgent", F.lit(None)))
    got = history.song_at_session_item(hist, session_id=338, item=4).collect()
    assert [tuple(r) for r in got] == [("Faithless", "Music Matters (Mark Knight Dub)", 495.3073)]


def test_upsert_replay_changes_nothing(spark, sf_tiny, scratch):
    hist = history.history_rows(spark.read.parquet(f"{sf_tiny}/play_log.parquet"))
    first, second = history._batches(hist)
    spark.sql("CREATE DATABASE IF NOT EXISTS hist_replay")
    table, root = "hist_replay.event_table", f"{scratch}/hist_replay"
    history.load_keyed_history(spark, first, table, root)
    once = normalized(history.upsert_keyed_history(spark, second, table, root).collect())
    twice = normalized(history.upsert_keyed_history(spark, second, table, root).collect())
    assert once == twice


def test_partial_upsert_rejects_unknown_columns(spark, scratch):
    from quaywise.operators.upsert import partial_upsert
    cur = spark.createDataFrame([("a", 1.0, "t", "x", 5)], "artist string, length float, song_title string, first_name string, sessionId long")
    bad = spark.createDataFrame([("a", 1.0, "t", "y")], "artist string, length float, song_title string, nickname string")
    with pytest.raises(ValueError):
        partial_upsert(cur, bad, history.KEY)
    batch = spark.createDataFrame([("a", 1.0, "t", None), ("b", 2.0, "u", "z")],
                                  "artist string, length float, song_title string, first_name string")
    got = sorted(tuple(r) for r in partial_upsert(cur, batch, history.KEY).collect())
    assert got == [("a", 1.0, "t", None, 5), ("b", 2.0, "u", "z", None)]


def test_keyed_table_is_bucketed_on_its_key(spark, sf_tiny, scratch):
    hist = history.history_rows(spark.read.parquet(f"{sf_tiny}/play_log.parquet"))
    spark.sql("CREATE DATABASE IF NOT EXISTS hist_layout")
    table = "hist_layout.event_table"
    history.load_keyed_history(spark, hist, table, f"{scratch}/hist_layout", num_buckets=4)
    info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    assert info["Num Buckets"] == "4"
    assert info["Bucket Columns"] == "[`artist`, `length`, `song_title`]"
    assert info["Sort Columns"] == "[`artist`, `length`, `song_title`]"


def test_song_lookup_reads_one_bucket(spark, sf_tiny, scratch):
    hist = history.history_rows(spark.read.parquet(f"{sf_tiny}/play_log.parquet"))
    spark.sql("CREATE DATABASE IF NOT EXISTS hist_lookup")
    table = history.publish_lookup(spark, hist, "song_users", "hist_lookup", f"{scratch}/hist_lookup",
                                   num_buckets=4)
    plan = table.where(F.col("song") == "y")._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 1 out of 4" in plan


def test_history_query_tables_rerun_gives_same_tables(spark, scratch):
    raw = _raw_rows(spark)
    folder = f"{scratch}/raw_rerun"
    (raw.coalesce(1).write.option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(f"{folder}/x"))
    root = f"{scratch}/rerun_root"
    first = sorted(tuple(r) for r in history.history_query_tables(spark, folder, "hist_rerun", root).collect())
    tables = {n: normalized(spark.table(f"hist_rerun.{n}").collect()) for n, *_ in history.LOOKUPS}
    second = sorted(tuple(r) for r in history.history_query_tables(spark, folder, "hist_rerun", root).collect())
    assert first == second == [("session_items", 2), ("song_users", 2), ("user_session_items", 2)]
    assert {n: normalized(spark.table(f"hist_rerun.{n}").collect()) for n, *_ in history.LOOKUPS} == tables


def test_one_session_of_a_listener_reads_one_bucket(spark, sf_tiny, scratch):
    hist = history.history_rows(spark.read.parquet(f"{sf_tiny}/play_log.parquet"))
    table = history.publish_lookup(spark, hist, "user_session_items", "hist_session", f"{scratch}/hist_session", 4)
    user, session = hist.where("userId IS NOT NULL").select("userId", "sessionId").first()
    found = history.stored_user_session(table, user, session)
    assert "SelectedBucketsCount: 1 out of 4" in found._jdf.queryExecution().executedPlan().toString()
    expected = history.user_session_table(hist).where((F.col("user_id") == user) & (F.col("session_id") == session))
    assert normalized(found.collect()) == normalized(expected.collect())


def test_questions_take_parameters(spark, sf_tiny, scratch):
    hist = history.history_rows(spark.read.parquet(f"{sf_tiny}/play_log.parquet"))
    row = hist.where("userId IS NOT NULL AND song IS NOT NULL").orderBy(F.desc("ts")).first()
    answers = history.answer_history_questions(
        spark, hist, "hist_asked", f"{scratch}/hist_asked", item=row["itemInSession"], user_id=row["userId"],
        session_id=row["sessionId"], user_session_id=row["sessionId"], title=row["song"]).collect()
    assert {r["question"]: r["song"] for r in answers if r["question"] == 1} == {1: row["song"]}
    assert len([r for r in answers if r["question"] == 2]) == history.session_playlist(
        hist, row["userId"], row["sessionId"]).count()
    assert len([r for r in answers if r["question"] == 3]) == history.song_listeners(hist, row["song"]).count()


def test_inserted_rows_replace_stored_ones(spark, scratch):
    # Made-up history.
    schema = "artist string, song_title string, length float, itemInSession int, sessionId bigint"
    spark.sql("CREATE DATABASE IF NOT EXISTS hist_insert")
    table, root = "hist_insert.t", f"{scratch}/hist_insert"
    publish_table(spark, spark.createDataFrame([("a", "s", 1.1, 1, 1), ("b", "s", 2.0, 1, 1)], schema), table, root)
    rows = [("a", "s", 1.1, 8, 8), ("a", "s", 1.1, 9, 9), ("O'x \"y\"", "50% \\", 1.5, 1, 1), (None, "s", 1.0, 1, 1)]
    for _ in range(2):
        got = history.insert_history_rows(spark, table, root, rows)
        assert sorted((r[0], r[1], r[3]) for r in got.collect()) == [("O'x \"y\"", "50% \\", 1), ("a", "s", 9), ("b", "s", 1)]
