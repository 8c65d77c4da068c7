"""SQL (DuckDB dialect) for the event-log queries, over ``play_log``."""

_NUMERIC = ["itemInSession", "length", "registration", "sessionId", "status", "ts", "userId"]

DESCRIBE_LOG_COLUMNS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, "
    f"CAST(avg({c}) AS DOUBLE) AS mean, CAST(stddev_samp({c}) AS DOUBLE) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM play_log"
    for c in _NUMERIC)

_REST = ["artist", "auth", "firstName", "gender", "lastName", "length", "level", "location",
         "method", "page", "registration", "song", "status", "userAgent"]

NUMBER_LOG_EVENTS = (
    "SELECT CAST(row_number() OVER (ORDER BY "
    + ", ".join(f"{c} NULLS LAST" for c in ["ts", "userId", "sessionId", "itemInSession"] + _REST)
    + ") AS BIGINT) AS event_no, ts, userId, sessionId, itemInSession, page FROM play_log")

STAGED_EVENTS = (
    "SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, "
    "method, page, registration, sessionId, song, status, ts, userAgent, userId FROM play_log")

STAGED_SONGS = (
    "SELECT artist_id, artist_latitude, artist_location, artist_longitude, artist_name, "
    "duration, num_songs, song_id, title, year FROM song_catalog")

EXACT_LISTENERS_PER_SONG = """
SELECT artist, song, CAST(count(DISTINCT userId) AS BIGINT) AS listeners FROM play_log
WHERE page = 'NextSong' AND userId IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
"""
