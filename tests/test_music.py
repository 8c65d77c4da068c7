import pytest
from pyspark.sql import functions as F

from quaywise.plans import music, music_sql
from tests.oracle import assert_same_rows

CASES = [
    (music.songplays_fact_job, music_sql.SONGPLAYS_FACT),
    (music.users_dim_job, music_sql.USERS_DIM),
    (music.users_dim_literal_job, music_sql.USERS_DIM_LITERAL),
    (music.songs_dim_job, music_sql.SONGS_DIM),
    (music.songs_dim_literal_job, music_sql.SONGS_DIM_LITERAL),
    (music.artists_dim_job, music_sql.ARTISTS_DIM),
    (music.artists_dim_literal_job, music_sql.ARTISTS_DIM_LITERAL),
    (music.time_dim_job, music_sql.TIME_DIM),
    (music.time_dim_literal_job, music_sql.TIME_DIM_LITERAL),
    (music.music_constraint_check_job, music_sql.MUSIC_CONSTRAINT_CHECK),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_music_queries_match_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("job,sql", CASES[:3] + CASES[5:8], ids=lambda c: getattr(c, "__name__", "sql"))
def test_music_queries_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_songplays_append_equals_full_fact(spark, sf_small):
    assert_same_rows(music.songplays_append_job(spark, sf_small), music_sql.SONGPLAYS_FACT, sf_small)


def test_users_and_time_incremental_equal_full_rebuild(spark, sf_small):
    assert_same_rows(music.users_dim_incremental_job(spark, sf_small), music_sql.USERS_DIM, sf_small)
    assert_same_rows(music.time_dim_incremental_job(spark, sf_small), music_sql.TIME_DIM, sf_small)


def test_music_warehouse_counts_and_rerun(spark, sf_small):
    assert_same_rows(music.music_warehouse_job(spark, sf_small), music_sql.MUSIC_TABLE_COUNTS, sf_small)
    assert_same_rows(music.music_warehouse_incremental_job(spark, sf_small),
                     music_sql.MUSIC_TABLE_COUNTS, sf_small)


def test_warehouse_rerun_keeps_rows_and_ids(spark, sf_tiny, scratch):
    events, songs = music._inputs(spark, sf_tiny)
    db = "music_rerun"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    root = f"{scratch}/music_rerun"
    music.music_warehouse(spark, events, songs, db, root)
    first = sorted(spark.table(f"{db}.songplays_table").collect())
    music.music_warehouse(spark, events, songs, db, root)
    second = sorted(spark.table(f"{db}.songplays_table").collect())
    assert first == second
    assert spark.table(f"{db}.songplays_table").agg(F.max("songplay_id")).collect()[0][0] == len(first)


def _events(spark, rows):
    from quaywise.plans import schemas
    cols = schemas.STAGING_EVENTS.fieldNames()
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schemas.STAGING_EVENTS)


def test_songplays_on_built_rows(spark):
    from quaywise.plans import schemas
    # Made-up plays and catalogue rows for the test.
    base = dict(page="NextSong", level="paid", location="Town", userAgent='"Agent"', sessionId=5)
    events = _events(spark, [
        dict(base, artist="A", song="Song", ts=1000999, userId=2, itemInSession=1),
        dict(base, artist="A", song="Song", ts=1000001, userId=1, itemInSession=0),
        dict(base, artist="B", song="Song", ts=2000000, userId=1, itemInSession=2),
        dict(base, artist="A", song=None, ts=3000000, userId=1, itemInSession=3),
        dict(base, artist="a", song="Song", ts=4000000, userId=1, itemInSession=4),
        dict(base, artist="A", song="Song", ts=5000000, userId=1, itemInSession=5, page="Home"),
    ])
    songs = spark.createDataFrame([
        ("AR1", None, None, None, "A", 1.0, 1, "SO1", "Song", 2000),
        ("AR1", None, None, None, "A", 1.0, 1, "SO1", "Song", 2000),
        ("AR2", None, None, None, "B", 1.0, 1, "SO2", "Song", 2000),
    ], schemas.STAGING_SONGS)
    got = [tuple(r) for r in music.songplays_fact(events, songs).orderBy("songplay_id").collect()]
    # Both plays in second 1000 (user 1 first), each doubled by the repeated catalogue row;
    # artist B matches its own row; NULL song, other case and other pages never match.
    assert [(r[0], r[1].second, r[2], r[4]) for r in got] == [
        (1, 40, 1, "SO1"), (2, 40, 1, "SO1"), (3, 40, 2, "SO1"), (4, 40, 2, "SO1"),
        (5, 20, 1, "SO2")]
    assert got[0][1].minute == 16


def test_music_checks_report_seeded_violations(spark):
    from quaywise.plans import schemas
    # Made-up rows for the test: a user without a first name, a repeated song id,
    # an artist without a name and a repeated second.
    users = spark.createDataFrame([(1, None, "Lee", "F", "paid"), (2, "Bo", "Ray", "M", "free")],
                                  schemas.USERS)
    songs = spark.createDataFrame([("S1", "T", "A1", 2000, 1.0), ("S1", "U", "A1", 2001, 2.0),
                                   (None, "V", "A2", 0, 3.0)], schemas.SONGS)
    artists = spark.createDataFrame([("A1", None, "", None, None)], schemas.ARTISTS)
    import datetime
    t = datetime.datetime(2025, 12, 29, 10, 0, 0)
    times = spark.createDataFrame([(t, 10, 29, 1, 12, 2025, 1), (t, 10, 29, 1, 12, 2025, 1)],
                                  schemas.TIMES)
    plays = spark.createDataFrame([(1, t, None, "paid", "S1", "A1", 5, "X", "Y")], schemas.SONGPLAYS)
    got = sorted(tuple(r) for r in music.music_checks({
        "songplays_table": plays, "user_table": users, "song_table": songs,
        "artist_table": artists, "time_table": times}).collect())
    assert got == [("artist_table", "name", "not_null", 1),
                   ("song_table", "song_id", "primary_key", 3),
                   ("songplays_table", "user_id", "not_null", 1),
                   ("time_table", "start_time", "primary_key", 2),
                   ("user_table", "first_name", "not_null", 1)]
