"""Bikes that were moved between two trips, found by an as-of join of each trip to the last arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.sources.tables import parquet_table


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Trips that start elsewhere than where their bike last arrived.

    Rows with the same ``trip_id`` are copies of one trip. The last arrival is that of the
    other trip with the greatest end time not after this trip's start, ties to the greatest
    ``trip_id``. Each bike's arrivals and departures are put in one time line, so a trip
    meets its last arrival by looking back instead of by a join with all earlier trips. A
    trip that ends before it starts could meet itself, so every arrival also carries the
    one before it.
    """
    once = trips.where("bikeid IS NOT NULL").select(
        "trip_id", "bikeid", "start_time", "end_time", "from_station_id", "to_station_id").dropDuplicates(["trip_id"])
    arrivals = once.where("end_time IS NOT NULL").select(
        "bikeid", F.col("end_time").alias("at"), F.lit(0).alias("leaves"), "trip_id",
        F.struct("end_time", "trip_id", "to_station_id").alias("arrival"))
    in_turn = Window.partitionBy("bikeid").orderBy("at", "leaves", "trip_id")
    arrivals = arrivals.withColumn("before", F.lag("arrival").over(in_turn))
    departures = once.where("start_time IS NOT NULL").select(
        "bikeid", F.col("start_time").alias("at"), F.lit(1).alias("leaves"), "trip_id", "from_station_id")
    line = arrivals.withColumn("last", F.struct("arrival", "before")).drop("arrival", "before") \
        .unionByName(departures, allowMissingColumns=True)
    met = line.withColumn("last", F.last("last", ignorenulls=True).over(
        in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where("leaves = 1")
    own = F.col("last.arrival.trip_id") == F.col("trip_id")
    left = met.withColumn("left", F.when(own, F.col("last.before")).otherwise(F.col("last.arrival")))
    return left.where("left.to_station_id <> from_station_id").select(
        "trip_id", F.col("bikeid").alias("bike_id"), F.col("left.to_station_id").alias("left_station_id"),
        F.col("left.end_time").alias("left_at"), F.col("from_station_id").alias("found_station_id"),
        F.col("at").alias("found_at"))


BIKE_RELOCATIONS = """
WITH once AS (SELECT DISTINCT ON (trip_id) * FROM trips),
last AS (
  SELECT t.trip_id, t.bikeid, t.from_station_id, t.start_time,
         (SELECT {'station': a.to_station_id, 'at': a.end_time} FROM once a
          WHERE a.bikeid = t.bikeid AND a.trip_id <> t.trip_id AND a.end_time <= t.start_time
          ORDER BY a.end_time DESC, a.trip_id DESC LIMIT 1) AS arrival
  FROM once t)
SELECT trip_id, bikeid AS bike_id, arrival.station AS left_station_id, arrival.at AS left_at,
       from_station_id AS found_station_id, start_time AS found_at
FROM last WHERE arrival.station <> from_station_id
"""


def bike_relocations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bike_relocations(parquet_table(spark, source_dir, "trips"))
