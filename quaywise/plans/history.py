"""Listening history: raw event CSV files to one dataset, keyed tables and lookups.

The raw files are merged by one recursive CSV scan (no driver-side file
loop), filtered to rows that name an artist, projected by position and
written as one quoted CSV dataset. Keyed tables keep the last write per key
by an explicit ordering, reduced per key before the shuffle; they are
stored bucketed on their lookup key and sorted by their clustering columns so
that a lookup reads one bucket. Defaults that depend on the data (the first
session with a fourth item, the most played title) are single-row aggregates
joined back to the history, so no value travels through the driver.
"""

from __future__ import annotations

import logging

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywise.operators.pick import greatest_per_key
from quaywise.operators.profile import infer_text_types
from quaywise.operators.select import project_by_position
from quaywise.operators.upsert import keyed_upsert, partial_upsert, split_null_keys
from quaywise.plans import schemas
from quaywise.session import new_run_dir
from quaywise.sinks.files import csv_quote_all_sink
from quaywise.sinks.tables import (
    create_table,
    drop_table,
    insert_values,
    new_version_path,
    publish_table,
    run_database,
    use_namespace,
    write_version,
)
from quaywise.sources.delimited import csv_multi_file_scan, spans_lines
from quaywise.sources.tables import parquet_table

log = logging.getLogger("quaywise.history")

# Events before this moment (epoch ms of 2026-01-01 00:00:00 UTC) form the
# first batch of the two-batch upsert jobs; later or untimed events the second.
SECOND_BATCH_MS = 1767225600000

KEY = ["artist", "length", "song_title"]
KEY_BY_TITLE = ["artist", "song_title"]
LOOKUP_KEY = "user_session_key"


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def read_raw_history(spark: SparkSession, folder: str, multi_line: bool | None = None) -> DataFrame:
    """Every visible raw event file below ``folder``, as 17 positional text fields."""
    return csv_multi_file_scan(spark, folder, _text_schema(schemas.RAW_HISTORY), multi_line)


def consolidate(raw: DataFrame) -> DataFrame:
    """Rows whose artist is not empty (a lone space counts), projected by position."""
    kept = raw.where(F.col(raw.columns[0]).isNotNull() & (F.col(raw.columns[0]) != ""))
    return project_by_position(kept, schemas.HISTORY_POSITIONS, schemas.HISTORY.fieldNames())


def read_consolidated(spark: SparkSession, path: str, typed: bool = True,
                      multi_line: bool | None = None) -> DataFrame:
    """The consolidated dataset, typed as declared or as header-named text."""
    schema = schemas.HISTORY if typed else None
    df = csv_multi_file_scan(spark, path, schema, multi_line)
    return df


def consolidate_event_files(spark: SparkSession, raw_folder: str, out_path: str,
                            multi_line: bool | None = None) -> DataFrame:
    """Merge the raw files into one quoted CSV dataset and return it read back, typed.

    Files without quoted line breaks are split across tasks; unless ``multi_line`` says
    whether there are any, the raw files are searched for them once.
    """
    if multi_line is None:
        multi_line = spans_lines(spark, raw_folder)
    csv_quote_all_sink(consolidate(read_raw_history(spark, raw_folder, multi_line)), out_path)
    return read_consolidated(spark, out_path, multi_line=multi_line)


def consolidated_row_count(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Records (not lines, not the header) of the consolidated dataset."""
    return read_consolidated(spark, path, typed=False, multi_line=multi_line).agg(
        F.count(F.lit(1)).cast("long").alias("row_count"))


def infer_history_csv_types(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Per header column, the narrowest of int, bigint, double and string."""
    return infer_text_types(read_consolidated(spark, path, typed=False, multi_line=multi_line))


def history_rows(events: DataFrame) -> DataFrame:
    """Event rows that name an artist (neither NULL nor empty)."""
    return events.where(F.col("artist").isNotNull() & (F.col("artist") != ""))


def keyed_input(history: DataFrame) -> DataFrame:
    return history.select(
        "artist", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        F.col("length").cast("float").alias("length"), F.col("song").alias("song_title"),
        F.col("sessionId").cast("long").alias("sessionId"),
        F.col("itemInSession").cast("int").alias("itemInSession"))


KEYED_ORDER = ["sessionId", "itemInSession", "first_name", "last_name"]
KEYED_COLUMNS = schemas.KEYED_HISTORY.fieldNames()


def keyed_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per (artist, 32-bit length, title), rows rejected for a NULL key part).

    The row kept is the last write: greatest (sessionId, itemInSession), NULLs
    smallest, then the greatest names.
    """
    ok, rejected = split_null_keys(keyed_input(history), KEY)
    table = greatest_per_key(ok, KEY, KEYED_ORDER, []).select(*KEYED_COLUMNS)
    return table, rejected


def reduce_keyed_batch(history: DataFrame) -> DataFrame:
    """A later batch reduced to its last write per key, with sessionId for ordering."""
    return keyed_history(history)[0]


def keyed_history_items(history: DataFrame) -> DataFrame:
    """Second form: key (artist, title, length) carrying session and item position."""
    ok, _ = split_null_keys(keyed_input(history), KEY)
    return greatest_per_key(ok, KEY, ["sessionId", "itemInSession"], []) \
        .select("artist", "song_title", "length", "itemInSession", "sessionId")


def keyed_history_by_title(history: DataFrame) -> DataFrame:
    """Key (artist, title) only: the same song at another length overwrites."""
    ok, _ = split_null_keys(keyed_input(history), KEY_BY_TITLE)
    return greatest_per_key(ok, KEY_BY_TITLE, ["sessionId", "itemInSession", "length"], []) \
        .select("artist", "song_title", "length", "itemInSession")


def _report_rejected(rejected: DataFrame, what: str) -> int:
    """Count rows rejected for a NULL key part and log the count."""
    n = rejected.count()
    (log.warning if n else log.info)("rejected %d %s with a NULL key part", n, what)
    return n


def load_keyed_history(spark: SparkSession, history: DataFrame, table: str, root: str,
                       num_buckets: int | None = None) -> DataFrame:
    """Load history into the keyed table; rows already stored are outranked by the load.

    Rows with a NULL key part are rejected and counted in the log. The table
    is bucketed and sorted on its key; replaying a load leaves it unchanged.
    """
    loaded, rejected = keyed_history(history)
    _report_rejected(rejected, "history rows")
    if spark.catalog.tableExists(table):
        loaded = keyed_upsert(spark.table(table), loaded, KEY)
    buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    publish_table(spark, loaded, table, root, bucket_cols=KEY, sort_cols=KEY, num_buckets=buckets)
    return spark.table(table)


def upsert_keyed_history(spark: SparkSession, batch_history: DataFrame, table: str, root: str,
                         num_buckets: int | None = None) -> DataFrame:
    """Upsert a later batch: keys in the batch take its last write, others stay."""
    return load_keyed_history(spark, batch_history, table, root, num_buckets)


def partial_upsert_keyed_history(spark: SparkSession, batch: DataFrame, table: str, root: str,
                                 num_buckets: int | None = None) -> DataFrame:
    """Upsert a batch that supplies only some of the table's columns.

    ``batch`` holds the key and the supplied columns, one row per key; a
    column the table lacks is rejected, and so is a row with a NULL key part.
    """
    ok, rejected = split_null_keys(batch, KEY)
    _report_rejected(rejected, "batch rows")
    merged = partial_upsert(spark.table(table), ok, KEY)
    buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    publish_table(spark, merged, table, root, bucket_cols=KEY, sort_cols=KEY, num_buckets=buckets)
    return spark.table(table)


def insert_history_rows(spark: SparkSession, table: str, root: str, rows: Sequence[Sequence]) -> DataFrame:
    """Insert literal rows (artist, song_title, length, itemInSession, sessionId) into a stored history.

    A row replaces the stored one with its key; of several with one key the last wins.
    Rows with a NULL key part are rejected and counted in the log. Returns the table.
    """
    stored = spark.table(table)
    given = f"{table}_inserted"
    schema = T.StructType([*stored.schema.fields, T.StructField("nth", T.LongType())])
    drop_table(spark, given)
    create_table(spark, given, schema, new_version_path(root, given))
    insert_values(spark, given, schema.fieldNames(), [(*row, nth) for nth, row in enumerate(rows)])
    ok, rejected = split_null_keys(spark.table(given), KEY)
    _report_rejected(rejected, "inserted rows")
    last = greatest_per_key(ok, KEY, ["nth"]).select(*stored.columns)
    publish_table(spark, keyed_upsert(stored, last, KEY), table, root)
    drop_table(spark, given)
    return spark.table(table)


def _with_ts(history: DataFrame) -> DataFrame:
    return history if "ts" in history.columns else history.withColumn("ts", F.lit(None).cast("long"))


def session_item_table(history: DataFrame) -> DataFrame:
    """One row per (session, item position): the latest write's artist, title and length."""
    rows = _with_ts(history).where(F.col("sessionId").isNotNull()
                                   & F.col("itemInSession").isNotNull())
    picked = greatest_per_key(rows, ["sessionId", "itemInSession"],
                              ["ts", "artist", "song", "length"], [])
    return picked.select(F.col("sessionId").cast("long").alias("session_id"),
                         F.col("itemInSession").cast("int").alias("item_in_session"),
                         "artist", F.col("song").alias("song_title"),
                         F.col("length").cast("double").alias("length"))


def user_session_table(history: DataFrame) -> DataFrame:
    """One row per (listener, session, item position) with song, artist and name."""
    rows = _with_ts(history).where(F.col("userId").isNotNull() & F.col("sessionId").isNotNull()
                                   & F.col("itemInSession").isNotNull())
    picked = greatest_per_key(rows, ["userId", "sessionId", "itemInSession"],
                              ["ts", "artist", "song", "firstName", "lastName"], [])
    return picked.select(F.col("userId").cast("long").alias("user_id"),
                         F.col("sessionId").cast("long").alias("session_id"),
                         F.col("itemInSession").cast("int").alias("item_in_session"),
                         "artist", "song", F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"))


def song_user_table(history: DataFrame) -> DataFrame:
    """One row per (title, listener) with the listener's name from their latest play."""
    rows = _with_ts(history).where(F.col("song").isNotNull() & F.col("userId").isNotNull())
    picked = greatest_per_key(rows, ["song", "userId"],
                              ["ts", "sessionId", "itemInSession", "firstName", "lastName"], [])
    return picked.select("song", F.col("userId").cast("long").alias("user_id"),
                         F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"))


def user_session_key(user_id: Column, session_id: Column) -> Column:
    """One number for a listener's session.

    Spark skips the other buckets of a table only if it is bucketed by a single column,
    so the lookup table is bucketed by this one, and lookups filter on it too.
    """
    return F.xxhash64(user_id.cast("long"), session_id.cast("long"))


def keyed_user_sessions(history: DataFrame) -> DataFrame:
    return user_session_table(history).withColumn(
        LOOKUP_KEY, user_session_key(F.col("user_id"), F.col("session_id")))


def stored_user_session(table: DataFrame, user_id: int | None, session_id: int | None) -> DataFrame:
    """One listener's session from the stored lookup table, reading a single bucket."""
    user, session = F.lit(user_id).cast("long"), F.lit(session_id).cast("long")
    return table.where((F.col(LOOKUP_KEY) == user_session_key(user, session))
                       & (F.col("user_id") == user) & (F.col("session_id") == session)).drop(LOOKUP_KEY)


# Lookup tables: (name, builder, bucket columns, sort columns).
LOOKUPS = [
    ("session_items", session_item_table, ["session_id"], ["session_id", "item_in_session"]),
    ("user_session_items", keyed_user_sessions, [LOOKUP_KEY], [LOOKUP_KEY, "user_id", "session_id", "item_in_session"]),
    ("song_users", song_user_table, ["song"], ["song", "user_id"]),
]


def publish_lookup(spark: SparkSession, history: DataFrame, name: str, database: str, root: str,
                   num_buckets: int | None = None, rows: Observation | None = None) -> DataFrame:
    """Build one lookup table and store it grouped by its key, sorted for its lookup.

    With ``rows`` the number of stored rows is observed during the write.
    """
    _, build, buckets_by, sort_by = next(x for x in LOOKUPS if x[0] == name)
    use_namespace(spark, database)
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{database}.{name}"
    built = build(history)
    if rows is not None:
        built = built.observe(rows, F.count(F.lit(1)).alias("n"))
    publish_table(spark, built, table, root, bucket_cols=buckets_by,
                  sort_cols=sort_by, num_buckets=n)
    return spark.table(table)


def history_query_tables(spark: SparkSession, raw_folder: str, database: str, root: str,
                         num_buckets: int | None = None, multi_line: bool | None = None) -> DataFrame:
    """Consolidate the raw files, then publish one keyed table per lookup question."""
    history = consolidate_event_files(spark, raw_folder, new_version_path(root, "event_datafile"), multi_line)
    counts = []
    for name, *_ in LOOKUPS:
        seen = Observation(f"rows_{name}")
        publish_lookup(spark, history, name, database, root, num_buckets, rows=seen)
        counts.append((name, int(seen.get["n"])))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _one_value(df: DataFrame, column: str) -> DataFrame:
    """A frame of at most one row holding ``column`` (proven bounded: a global result)."""
    return F.broadcast(df.select(F.col(column).alias("_wanted")))


def song_at_session_item(history: DataFrame, session_id: int | None = None,
                         item: int = 4) -> DataFrame:
    """Distinct (artist, title, length) heard at one position of one session.

    By default the session is the smallest one that has a row at ``item``.
    """
    at_item = history.where(F.col("itemInSession") == item)
    if session_id is None:
        wanted = _one_value(at_item.agg(F.min("sessionId").alias("s")), "s")
        rows = at_item.join(wanted, at_item.sessionId == wanted._wanted, "inner")
    else:
        rows = at_item.where(F.col("sessionId") == session_id)
    return rows.select("artist", F.col("song").alias("song_title"), "length").distinct()


def session_playlist(history: DataFrame, user_id: int = 7, session_id: int | None = None) -> DataFrame:
    """One listener's distinct songs in one session, in play order, with their name."""
    mine = history.where(F.col("userId") == user_id)
    if session_id is None:
        wanted = _one_value(mine.agg(F.min("sessionId").alias("s")), "s")
        rows = mine.join(wanted, mine.sessionId == wanted._wanted, "inner")
    else:
        rows = mine.where(F.col("sessionId") == session_id)
    return (rows.select(F.col("itemInSession").alias("item_in_session"), "artist", "song",
                        F.col("firstName").alias("first_name"),
                        F.col("lastName").alias("last_name"))
            .distinct().orderBy("item_in_session", "artist", "song", "first_name", "last_name"))


def song_listeners(history: DataFrame, title: str | None = None) -> DataFrame:
    """First and last name of every listener (one row per user id) who heard ``title``.

    By default the title is the most played one, ties to the smallest.
    """
    if title is None:
        top = (history.where(F.col("song").isNotNull()).groupBy("song").count()
               .orderBy(F.col("count").desc(), F.col("song").asc()).limit(1))
        wanted = _one_value(top, "song")
        rows = history.join(wanted, history.song == wanted._wanted, "inner")
    else:
        rows = history.where(F.col("song") == title)
    listeners = rows.where(F.col("userId").isNotNull())
    picked = greatest_per_key(listeners, ["userId"],
                              ["sessionId", "itemInSession", "firstName", "lastName"], [])
    return picked.select(F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"))


def answer_history_questions(spark: SparkSession, history: DataFrame, database: str, root: str,
                             item: int = 4, user_id: int = 7, session_id: int | None = None,
                             user_session_id: int | None = None, title: str | None = None) -> DataFrame:
    """Store one keyed table per question, answer all three from them, then drop them.

    1: what was heard at position ``item`` of session ``session_id``, by default the first
    that has one; 2: the songs of listener ``user_id`` in ``user_session_id``, by default
    their first session; 3: who heard ``title``, by default the most played one.
    ``question`` tells the answers apart; columns that a question does not name are NULL.
    """
    for name, *_ in LOOKUPS:
        publish_lookup(spark, history, name, database, root)
    if session_id is None:
        session_id = history.where(F.col("itemInSession") == item).agg(F.min("sessionId")).first()[0]
    if user_session_id is None:
        user_session_id = history.where(F.col("userId") == user_id).agg(F.min("sessionId")).first()[0]
    if title is None:
        top = history.where("song IS NOT NULL").groupBy("song").count().orderBy(F.col("count").desc(), "song").first()
        title = top["song"] if top else None
    items, playlists, listeners = (spark.table(f"{database}.{name}") for name, *_ in LOOKUPS)
    first = items.where((F.col("session_id") == F.lit(session_id)) & (F.col("item_in_session") == item)) \
        .select(F.lit(1).alias("question"), "artist", F.col("song_title").alias("song"), "length")
    second = stored_user_session(playlists, user_id, user_session_id) \
        .select(F.lit(2).alias("question"), "item_in_session", "artist", "song", "first_name", "last_name")
    third = listeners.where(F.col("song") == F.lit(title)) \
        .select(F.lit(3).alias("question"), "first_name", "last_name")
    answers = second.unionByName(first, True).unionByName(third, True).select(
        "question", "item_in_session", "artist", "song", "length", "first_name", "last_name")
    path = new_version_path(root, "answers")
    write_version(answers, path)
    for name, *_ in LOOKUPS:
        drop_table(spark, f"{database}.{name}")
    return spark.read.schema(answers.schema).parquet(path)


# Jobs over a folder holding the event log (play_log) as Parquet.

def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_rows(parquet_table(spark, source_dir, "play_log"))


def _run_space(spark: SparkSession) -> tuple[str, str]:
    return run_database(spark, "history"), new_run_dir(spark, "history")


def load_keyed_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    database, root = _run_space(spark)
    return load_keyed_history(spark, _history(spark, source_dir), f"{database}.event_table", root)


def load_keyed_history_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return keyed_history_items(_history(spark, source_dir))


def load_keyed_history_by_title_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return keyed_history_by_title(_history(spark, source_dir))


def song_at_session_item_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return song_at_session_item(_history(spark, source_dir))


def session_playlist_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_playlist(_history(spark, source_dir))


def song_listeners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return song_listeners(_history(spark, source_dir))


def answer_history_questions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return answer_history_questions(spark, _history(spark, source_dir), *_run_space(spark))


def session_item_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    database, root = _run_space(spark)
    return publish_lookup(spark, _history(spark, source_dir), "session_items", database, root)


def user_session_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    database, root = _run_space(spark)
    return publish_lookup(spark, _history(spark, source_dir), "user_session_items", database, root).drop(LOOKUP_KEY)


def song_user_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    database, root = _run_space(spark)
    return publish_lookup(spark, _history(spark, source_dir), "song_users", database, root)


def _batches(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    first = history.where(F.col("ts") < SECOND_BATCH_MS)
    second = history.where((F.col("ts") >= SECOND_BATCH_MS) | F.col("ts").isNull())
    return first, second


def history_two_batch_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    database, root = _run_space(spark)
    table = f"{database}.event_table"
    first, second = _batches(_history(spark, source_dir))
    load_keyed_history(spark, first, table, root)
    return upsert_keyed_history(spark, second, table, root)


def partial_upsert_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    database, root = _run_space(spark)
    table = f"{database}.event_table"
    first, second = _batches(_history(spark, source_dir))
    load_keyed_history(spark, first, table, root)
    batch = reduce_keyed_batch(second).select("artist", "first_name", "last_name", "length",
                                              "song_title")
    return partial_upsert_keyed_history(spark, batch, table, root)
