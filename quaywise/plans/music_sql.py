"""SQL (DuckDB dialect) stating what the music queries return.

Each constant reads the event log ``play_log`` and the catalogue
``song_catalog`` as tables and is used by the tests to check the Spark jobs.
"""

# Epoch milliseconds to the zone-free second, milliseconds dropped.
_SECOND = "epoch_ms(ts // 1000 * 1000)"

_SONGPLAY_ROWS = f"""
SELECT epoch_ms(e.ts // 1000 * 1000) AS start_time, e.userId AS user_id, e.level,
       s.song_id, s.artist_id, e.sessionId AS session_id, e.location,
       e.userAgent AS user_agent, e.itemInSession
FROM play_log e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
WHERE e.page = 'NextSong'
"""

SONGPLAYS_FACT = f"""
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS LAST, user_id NULLS LAST,
         session_id NULLS LAST, itemInSession NULLS LAST, song_id NULLS LAST, level NULLS LAST,
         artist_id NULLS LAST, location NULLS LAST, user_agent NULLS LAST) AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM ({_SONGPLAY_ROWS}) p
"""

USERS_DIM = """
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST,
           sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST, level DESC NULLS LAST,
           firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
  FROM play_log WHERE userId IS NOT NULL) t
WHERE rn = 1
"""

USERS_DIM_LITERAL = """
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM play_log WHERE userId IS NOT NULL
"""

SONGS_DIM = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT song_id, title, artist_id, year, duration,
         row_number() OVER (PARTITION BY song_id ORDER BY year DESC NULLS LAST,
           title DESC NULLS LAST, artist_id DESC NULLS LAST, duration DESC NULLS LAST) AS rn
  FROM song_catalog WHERE song_id IS NOT NULL) t
WHERE rn = 1
"""

SONGS_DIM_LITERAL = "SELECT song_id, title, artist_id, year, duration FROM song_catalog"

ARTISTS_DIM = """
SELECT artist_id, name, location, latitude, longitude FROM (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude,
         row_number() OVER (PARTITION BY artist_id ORDER BY song_id ASC NULLS LAST,
           artist_name ASC NULLS LAST, artist_location ASC NULLS LAST,
           artist_latitude ASC NULLS LAST, artist_longitude ASC NULLS LAST) AS rn
  FROM song_catalog WHERE artist_id IS NOT NULL) t
WHERE rn = 1
"""

ARTISTS_DIM_LITERAL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
"""

_TIME_PARTS = """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday
"""

TIME_DIM = f"""{_TIME_PARTS}
FROM (SELECT DISTINCT {_SECOND} AS start_time FROM play_log WHERE ts IS NOT NULL) t
"""

TIME_DIM_LITERAL = f"""{_TIME_PARTS}
FROM (SELECT {_SECOND} AS start_time FROM play_log WHERE ts IS NOT NULL) t
"""

MUSIC_TABLE_COUNTS = f"""
SELECT 'songplays_table' AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM ({_SONGPLAY_ROWS}) p
UNION ALL
SELECT 'user_table', CAST(count(DISTINCT userId) AS BIGINT) FROM play_log
UNION ALL
SELECT 'song_table', CAST(count(DISTINCT song_id) AS BIGINT) FROM song_catalog
UNION ALL
SELECT 'artist_table', CAST(count(DISTINCT artist_id) AS BIGINT) FROM song_catalog
UNION ALL
SELECT 'time_table', CAST(count(DISTINCT {_SECOND}) AS BIGINT) FROM play_log
"""

_CHECKS = [
    ("songplays_table", "start_time", "not_null", "SELECT count(*) FROM fact WHERE start_time IS NULL"),
    ("songplays_table", "user_id", "not_null", "SELECT count(*) FROM fact WHERE user_id IS NULL"),
    ("songplays_table", "level", "not_null", "SELECT count(*) FROM fact WHERE level IS NULL"),
    ("user_table", "first_name", "not_null", "SELECT count(*) FROM users WHERE first_name IS NULL"),
    ("user_table", "last_name", "not_null", "SELECT count(*) FROM users WHERE last_name IS NULL"),
    ("user_table", "level", "not_null", "SELECT count(*) FROM users WHERE level IS NULL"),
    ("song_table", "title", "not_null", "SELECT count(*) FROM songs WHERE title IS NULL"),
    ("song_table", "artist_id", "not_null", "SELECT count(*) FROM songs WHERE artist_id IS NULL"),
    ("artist_table", "name", "not_null", "SELECT count(*) FROM artists WHERE name IS NULL"),
    ("time_table", "start_time", "primary_key",
     "SELECT count(*) FROM times WHERE start_time IS NULL"),
]

MUSIC_CONSTRAINT_CHECK = (
    f"WITH fact AS ({SONGPLAYS_FACT}), users AS ({USERS_DIM}), songs AS ({SONGS_DIM}), "
    f"artists AS ({ARTISTS_DIM}), times AS ({TIME_DIM}), checks AS ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, "
        f"CAST(({q}) AS BIGINT) AS violations" for t, c, r, q in _CHECKS)
    + ") SELECT * FROM checks WHERE violations > 0"
)
