"""SQL (DuckDB dialect) for the listening-history queries, over ``play_log``."""

_HISTORY = "SELECT * FROM play_log WHERE artist IS NOT NULL AND artist <> ''"

_KEYED_INPUT = f"""
SELECT artist, firstName AS first_name, lastName AS last_name, CAST(length AS FLOAT) AS length,
       song AS song_title, sessionId, itemInSession, ts
FROM ({_HISTORY}) h WHERE length IS NOT NULL AND song IS NOT NULL
"""


def _keyed(where: str = "TRUE") -> str:
    return f"""
SELECT artist, first_name, last_name, length, song_title, sessionId FROM (
  SELECT *, row_number() OVER (PARTITION BY artist, length, song_title
    ORDER BY sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST,
             first_name DESC NULLS LAST, last_name DESC NULLS LAST) AS rn
  FROM ({_KEYED_INPUT}) k WHERE {where}) t
WHERE rn = 1"""


LOAD_KEYED_HISTORY = _keyed()

_FIRST = "ts < 1767225600000"
_SECOND = "(ts >= 1767225600000 OR ts IS NULL)"

HISTORY_TWO_BATCH_UPSERT = f"""
WITH b1 AS ({_keyed(_FIRST)}), b2 AS ({_keyed(_SECOND)})
SELECT * FROM b2
UNION ALL
SELECT * FROM b1 WHERE NOT EXISTS (
  SELECT 1 FROM b2 WHERE b2.artist = b1.artist AND b2.length = b1.length
                     AND b2.song_title = b1.song_title)
"""

PARTIAL_UPSERT_HISTORY = f"""
WITH b1 AS ({_keyed(_FIRST)}), b2 AS ({_keyed(_SECOND)})
SELECT coalesce(b1.artist, b2.artist) AS artist,
       CASE WHEN b2.artist IS NOT NULL THEN b2.first_name ELSE b1.first_name END AS first_name,
       CASE WHEN b2.artist IS NOT NULL THEN b2.last_name ELSE b1.last_name END AS last_name,
       coalesce(b1.length, b2.length) AS length,
       coalesce(b1.song_title, b2.song_title) AS song_title,
       b1.sessionId AS sessionId
FROM b1 FULL OUTER JOIN b2 ON b1.artist = b2.artist AND b1.length = b2.length
                          AND b1.song_title = b2.song_title
"""

LOAD_KEYED_HISTORY_ITEMS = f"""
SELECT artist, song_title, length, itemInSession, sessionId FROM (
  SELECT *, row_number() OVER (PARTITION BY artist, length, song_title
    ORDER BY sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST) AS rn
  FROM ({_KEYED_INPUT}) k) t
WHERE rn = 1
"""

LOAD_KEYED_HISTORY_BY_TITLE = f"""
SELECT artist, song_title, length, itemInSession FROM (
  SELECT artist, song AS song_title, CAST(length AS FLOAT) AS length, itemInSession,
         row_number() OVER (PARTITION BY artist, song ORDER BY sessionId DESC NULLS LAST,
           itemInSession DESC NULLS LAST, CAST(length AS FLOAT) DESC NULLS LAST) AS rn
  FROM ({_HISTORY}) h WHERE song IS NOT NULL) t
WHERE rn = 1
"""

SESSION_ITEM_TABLE = f"""
SELECT session_id, item_in_session, artist, song_title, length FROM (
  SELECT sessionId AS session_id, itemInSession AS item_in_session, artist, song AS song_title,
         length, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY
           ts DESC NULLS LAST, artist DESC NULLS LAST, song DESC NULLS LAST,
           length DESC NULLS LAST) AS rn
  FROM ({_HISTORY}) h WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL) t
WHERE rn = 1
"""

USER_SESSION_TABLE = f"""
SELECT user_id, session_id, item_in_session, artist, song, first_name, last_name FROM (
  SELECT userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, artist,
         song, firstName AS first_name, lastName AS last_name,
         row_number() OVER (PARTITION BY userId, sessionId, itemInSession ORDER BY
           ts DESC NULLS LAST, artist DESC NULLS LAST, song DESC NULLS LAST,
           firstName DESC NULLS LAST, lastName DESC NULLS LAST) AS rn
  FROM ({_HISTORY}) h
  WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND itemInSession IS NOT NULL) t
WHERE rn = 1
"""

SONG_USER_TABLE = f"""
SELECT song, user_id, first_name, last_name FROM (
  SELECT song, userId AS user_id, firstName AS first_name, lastName AS last_name,
         row_number() OVER (PARTITION BY song, userId ORDER BY ts DESC NULLS LAST,
           sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST,
           firstName DESC NULLS LAST, lastName DESC NULLS LAST) AS rn
  FROM ({_HISTORY}) h WHERE song IS NOT NULL AND userId IS NOT NULL) t
WHERE rn = 1
"""

SONG_AT_SESSION_ITEM = f"""
SELECT DISTINCT artist, song AS song_title, length FROM ({_HISTORY}) h
WHERE itemInSession = 4
  AND sessionId = (SELECT min(sessionId) FROM ({_HISTORY}) x WHERE itemInSession = 4)
"""

SESSION_PLAYLIST = f"""
SELECT DISTINCT itemInSession AS item_in_session, artist, song, firstName AS first_name,
       lastName AS last_name
FROM ({_HISTORY}) h
WHERE userId = 7 AND sessionId = (SELECT min(sessionId) FROM ({_HISTORY}) x WHERE userId = 7)
"""

SONG_LISTENERS = f"""
WITH top AS (
  SELECT song FROM ({_HISTORY}) h WHERE song IS NOT NULL GROUP BY song
  ORDER BY count(*) DESC, song ASC LIMIT 1)
SELECT first_name, last_name FROM (
  SELECT firstName AS first_name, lastName AS last_name,
         row_number() OVER (PARTITION BY userId ORDER BY sessionId DESC NULLS LAST,
           itemInSession DESC NULLS LAST, firstName DESC NULLS LAST,
           lastName DESC NULLS LAST) AS rn
  FROM ({_HISTORY}) h WHERE song = (SELECT song FROM top) AND userId IS NOT NULL) t
WHERE rn = 1
"""

CONSOLIDATED_HISTORY = f"""
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId,
       song, userId
FROM ({_HISTORY}) h
"""

CONSOLIDATED_ROW_COUNT = f"SELECT CAST(count(*) AS BIGINT) AS row_count FROM ({_HISTORY}) h"

HISTORY_TABLE_COUNTS = f"""
SELECT 'session_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT DISTINCT sessionId, itemInSession FROM ({_HISTORY}) h
      WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL) a
UNION ALL
SELECT 'user_session_items', count(*)
FROM (SELECT DISTINCT userId, sessionId, itemInSession FROM ({_HISTORY}) h
      WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND itemInSession IS NOT NULL) b
UNION ALL
SELECT 'song_users', count(*)
FROM (SELECT DISTINCT song, userId FROM ({_HISTORY}) h
      WHERE song IS NOT NULL AND userId IS NOT NULL) c
"""
