"""SQL (DuckDB dialect) stating what the music reports return."""

from quaywise.plans.music_sql import ARTISTS_DIM, SONGPLAYS_FACT, SONGS_DIM

WEEKLY_SONG_CHART = f"""
WITH plays AS (
  SELECT DISTINCT start_time, user_id, session_id, song_id FROM ({SONGPLAYS_FACT}) f
  WHERE start_time IS NOT NULL AND song_id IS NOT NULL),
chart AS (
  SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, song_id,
         count(*) AS plays, count(DISTINCT user_id) AS listeners
  FROM plays GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY week_start ORDER BY plays DESC) AS INTEGER) AS rank
  FROM chart)
SELECT r.week_start, r.song_id, s.title, a.name AS artist_name, r.plays, r.listeners, r.rank,
       b.rank AS previous_rank
FROM ranked r
LEFT JOIN ranked b ON b.song_id = r.song_id AND b.week_start = r.week_start - 7
LEFT JOIN ({SONGS_DIM}) s ON s.song_id = r.song_id
LEFT JOIN ({ARTISTS_DIM}) a ON a.artist_id = s.artist_id
"""


def _plain(column: str) -> str:
    return f"regexp_replace(nfc_normalize(lower({column})), '^\\s+|\\s+$', '', 'g')"


UNMATCHED_SONG_REPORT = f"""
WITH missing AS (
  SELECT artist, song, count(*) AS plays, count(DISTINCT userId) AS listeners
  FROM play_log p
  WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.artist_name = p.artist AND c.title = p.song)
  GROUP BY 1, 2)
SELECT m.artist, m.song, any_value(m.plays) AS plays, any_value(m.listeners) AS listeners,
       count(DISTINCT c.song_id) AS candidates, min(c.song_id) AS song_id
FROM missing m LEFT JOIN song_catalog c
  ON {_plain('c.artist_name')} = {_plain('m.artist')} AND {_plain('c.title')} = {_plain('m.song')}
GROUP BY 1, 2
"""
