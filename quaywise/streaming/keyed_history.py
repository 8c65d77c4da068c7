"""The keyed listening history maintained from the event log read as a stream.

A micro-batch is reduced to its last write per key and added to the stored changes;
readers use a view that picks the last write per key among all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quaywise.operators.pick import greatest_per_key
from quaywise.operators.upsert import split_null_keys
from quaywise.plans.history import KEY, KEYED_COLUMNS, KEYED_ORDER, history_rows, keyed_input
from quaywise.sinks.releases import Releases
from quaywise.streaming.changes import gather_changes
from quaywise.streaming.common import start

# The stored rows keep their item position, so a later batch can be compared
# with them on the full (sessionId, itemInSession, names) ordering.
STORED = KEYED_COLUMNS + ["itemInSession"]


def _reduce(rows: DataFrame) -> DataFrame:
    return greatest_per_key(rows, KEY, KEYED_ORDER, []).select(*STORED)


def _show_last_writes(spark: SparkSession, table: str, changes: str) -> None:
    """Let ``table`` show the last write per key among all stored ``changes``."""
    if spark.catalog.tableExists(table):
        return
    latest = ", ".join(f"{c} DESC NULLS LAST" for c in KEYED_ORDER)
    spark.sql(f"CREATE VIEW {table} AS SELECT {', '.join(STORED)} FROM (SELECT *, row_number() OVER "
              f"(PARTITION BY {', '.join(KEY)} ORDER BY {latest}) AS nth FROM {changes}) WHERE nth = 1")


def merge_history_batch(spark: SparkSession, batch: DataFrame, table: str, root: str) -> None:
    """Add a batch of log events to the keyed history ``table`` (``database.name``).

    Adding a batch twice changes nothing that readers see.
    """
    database, name = table.split(".")
    changes = f"{name}_changes"
    releases = Releases(spark, database, root)
    since = releases.current()
    ok, _ = split_null_keys(keyed_input(history_rows(batch)), KEY)
    path = releases.write(changes, _reduce(ok))
    written = spark.read.parquet(path)
    releases.declare(changes, written.schema)
    if not written.isEmpty():
        path, merged = gather_changes(releases, changes, path, _reduce)
        releases.publish({}, {changes: path}, since, {changes: merged})
    _show_last_writes(spark, table, f"{database}.{changes}")


def keyed_history_stream(events: DataFrame, table: str, root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Fold each micro-batch of log events into the keyed history table.

    The last write per key is a maximum, so replaying a batch after a restart is harmless
    and the table does not depend on where the batches were cut.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_history_batch(batch.sparkSession, batch, table, root)

    return start(events, merge, checkpoint, available_now=available_now)


def keyed_history_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*KEYED_COLUMNS)
