"""Event-log JSON files loaded into the staging table as they arrive."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quaywise.plans import schemas
from quaywise.sources.json import MALFORMED_FILE, raise_on_malformed, typed_json_rows
from quaywise.streaming.common import ALL_FILES, batch_table, overwrite_batch, start, stream_name


def parse_json_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed columns from JSON text lines (keys matched ignoring case), plus a malformed marker."""
    kept = lines.where(F.trim("value") != "")
    return typed_json_rows(kept.select("value", F.input_file_name().alias("_file")), schema)


def log_staging_stream(spark: SparkSession, source: str, table: str, location: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Stage each new JSON file below ``source`` exactly once into ``table``.

    A batch holding a malformed line fails the query, naming the file, before
    anything of that batch is written.
    """
    schema = schemas.STAGING_EVENTS
    batch_table(spark, table, schema, location)
    reader = spark.readStream.format("text").options(**ALL_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = parse_json_lines(reader.load(source), schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The check and the write both need the rows; kept on disk, they are read and parsed once.
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            raise_on_malformed(batch)
            overwrite_batch(batch.drop(MALFORMED_FILE), table, stream_name(checkpoint), batch_id)
        finally:
            batch.unpersist()

    return start(rows, write, checkpoint, available_now=available_now)


def staged_rows(spark: SparkSession, table: str) -> DataFrame:
    """The staging table's rows, without the batch bookkeeping columns."""
    return spark.table(table).drop("stream", "batch_id")
