"""The song-play fact built from the event log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quaywise.plans import schemas
from quaywise.plans.music import number_songplays, songplay_rows
from quaywise.streaming.common import batch_table, overwrite_batch, start, stream_name


def songplays_stream(events: DataFrame, songs: DataFrame, table: str, location: str,
                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Join each micro-batch of plays to the static catalogue and append numbered rows.

    Ids continue after the last id of the previous batch, so they stay
    gap-free across batches. Every batch records its last id in a one-row
    partition of ``<table>_ids`` (empty batches carry the previous value), so
    the next batch reads one tiny partition instead of scanning the fact; the
    first batch of a further stream continues after all other streams. A
    replayed batch renumbers from the same start and rewrites only its own
    partitions.
    """
    spark = events.sparkSession
    ids = f"{table}_ids"
    batch_table(spark, table, schemas.SONGPLAYS, location)
    batch_table(spark, ids, T.StructType([T.StructField("last_id", T.LongType())]),
                f"{location}_ids")
    rows = songplay_rows(events, songs)
    stream = stream_name(checkpoint)

    def append(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        own = F.col("stream") == stream
        before = own & (F.col("batch_id") == batch_id - 1) if batch_id else ~own
        previous = session.table(ids).where(before).agg(F.max("last_id")).collect()[0][0]
        start_id = 1 if previous is None else int(previous) + 1
        numbered = number_songplays(batch, start_id)
        overwrite_batch(numbered, table, stream, batch_id)
        last = numbered.agg(F.max("songplay_id")).collect()[0][0]
        last = start_id - 1 if last is None else int(last)
        overwrite_batch(session.createDataFrame([(last,)], "last_id bigint"), ids, stream, batch_id)

    return start(rows, append, checkpoint, available_now=available_now)


def songplay_table_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).drop("stream", "batch_id")


