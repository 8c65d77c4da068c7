"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quaywise.sinks.tables import schema_ddl

#: Every file below the source counts, in nested folders and however old it is.
ALL_FILES = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving below ``path`` as a stream, oldest first, with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema).options(**ALL_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def batch_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Create a table partitioned by stream and micro-batch, so each batch owns one partition."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl(schema)}, stream STRING, batch_id BIGINT) "
              f"USING parquet PARTITIONED BY (stream, batch_id) LOCATION '{location}'")


def stream_name(checkpoint: str) -> str:
    """A short name for the stream that keeps its progress in ``checkpoint``.

    Batch ids start at 0 for every checkpoint, so they identify a batch only
    together with this name.
    """
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def overwrite_batch(df: DataFrame, name: str, stream: str, batch_id: int) -> None:
    """Replace the rows of one batch: a replay after a restart rewrites the same partition."""
    spark = df.sparkSession
    view = f"_batch_rows_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (stream = '{stream}', batch_id = {batch_id}) "
              f"SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def start(df: DataFrame, handler, checkpoint: str, output_mode: str = "append",
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` handler and a checkpoint folder.

    ``available_now`` processes what is present (in as many batches as the
    source's per-trigger limit needs) and stops; otherwise the query runs on a
    processing-time trigger.
    """
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
