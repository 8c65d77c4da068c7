"""Station departure and arrival counts kept current while trips arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaywise.plans.traffic import traffic_from_counts
from quaywise.sinks.tables import new_version_path, publish_table, write_version
from quaywise.streaming.common import start


def station_moves(trips: DataFrame) -> DataFrame:
    """Each trip as one departure (with the origin's name) and one arrival."""
    moves = F.array(
        F.struct(F.col("from_station_id").alias("station_id"), F.lit("dep").alias("kind"),
                 F.col("from_station_name").alias("station_name")),
        F.struct(F.col("to_station_id").alias("station_id"), F.lit("arr").alias("kind"),
                 F.lit(None).cast("string").alias("station_name")))
    return trips.select(F.explode(moves).alias("m")).select("m.*")


def traffic_from_running_counts(counts: DataFrame) -> DataFrame:
    """Station traffic rows from the running counts, which have one row per station, kind and name.

    Arrivals carry no name, so only departures are left to be added up per station.
    """
    deps = counts.where(F.col("kind") == "dep")
    departures = deps.groupBy("station_id").agg(F.sum("n").alias("num_departures"))
    arrivals = counts.where(F.col("kind") == "arr").select("station_id", F.col("n").alias("num_arrivals"))
    return traffic_from_counts(departures, arrivals, deps.select("station_id", "station_name"))


def station_traffic_stream(trips: DataFrame, table: str, root: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Running counts per (station, departure name) in checkpointed state.

    The state holds one row per station and name, a bounded set, so the
    complete result is republished after each batch as one table replacement.
    """
    counts = station_moves(trips).groupBy("station_id", "kind", "station_name") \
        .agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Reading the batch updates the state, and the table is joined from several readings of the
        # counts. A cached batch is not recognised when it is joined to itself, so they are written.
        path = new_version_path(root, f"{table}_counts")
        write_version(batch, path)
        counts = batch.sparkSession.read.schema(batch.schema).parquet(path)
        publish_table(batch.sparkSession, traffic_from_running_counts(counts), table, root)

    return start(counts, publish, checkpoint, output_mode="complete", available_now=available_now)
