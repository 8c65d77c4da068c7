"""Bike-share traffic: departures and arrivals per station, trip loading and checks.

Station traffic is computed aggregate-first: departures are counted per
origin id and arrivals per destination id (each a partial aggregate before the
shuffle, so the busiest station costs nothing extra), the distinct origin
(id, name) pairs are found the same way, and only these small aggregates are
joined. The trips themselves are never joined.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.operators.constraints import length_over
from quaywise.plans import schemas
from quaywise.session import new_run_dir
from quaywise.sinks.tables import (
    run_database,
    create_table,
    new_version_path,
    publish_table,
)
from quaywise.sources.tables import parquet_table

log = logging.getLogger(__name__)

# Declared length limits of the trips table's text columns.
TEXT_LIMITS = {"from_station_name": 100, "to_station_name": 100, "usertype": 20, "gender": 6}
REQUIRED = ["trip_id", "start_time", "end_time", "bikeid", "tripduration", "from_station_id",
            "from_station_name", "to_station_id", "to_station_name"]


def station_counts(trips: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(departures per id, arrivals per id, distinct departure names per id)."""
    departures = trips.groupBy(F.col("from_station_id").alias("station_id")) \
        .agg(F.count(F.lit(1)).alias("num_departures"))
    arrivals = trips.groupBy(F.col("to_station_id").alias("station_id")) \
        .agg(F.count(F.lit(1)).alias("num_arrivals"))
    names = trips.select(F.col("from_station_id").alias("station_id"),
                         F.col("from_station_name").alias("station_name")).distinct()
    return departures, arrivals, names


def traffic_from_counts(departures: DataFrame, arrivals: DataFrame, names: DataFrame) -> DataFrame:
    """One row per departure (id, name) whose id both sends and receives bikes."""
    return (names.join(departures, "station_id", "inner")
            .join(arrivals, "station_id", "inner")
            .select(F.col("station_id").cast("long").alias("station_id"), "station_name",
                    F.col("num_departures").cast("long").alias("num_departures"),
                    F.col("num_arrivals").cast("long").alias("num_arrivals")))


def station_traffic(trips: DataFrame) -> DataFrame:
    """Station id, departure name, departures and arrivals; every trip row counts."""
    return traffic_from_counts(*station_counts(trips))


def rebuild_station_traffic(spark: SparkSession, trips: DataFrame, table: str, root: str) -> DataFrame:
    """Drop-and-rebuild the traffic table as one replacement."""
    publish_table(spark, station_traffic(trips), table, root)
    return spark.table(table)


def station_daily_balance(trips: DataFrame) -> DataFrame:
    """Bikes that each station gains or loses per day, with the running balance.

    Repeated rows of a trip count once. Each trip gives two events, a departure on the
    day it starts and an arrival on the day it ends; these are added up per station and
    day before the running sum, which then sees one row per day.
    """
    once = trips.select("trip_id", "from_station_id", "start_time", "to_station_id", "end_time").distinct()

    def event(station: str, time: str, departures: int) -> Column:
        return F.struct(F.col(station).cast("long").alias("station_id"), F.to_date(time).alias("day"),
                        F.lit(departures).alias("departure"), F.lit(1 - departures).alias("arrival"))

    events = once.select(F.explode(F.array(event("from_station_id", "start_time", 1),
                                           event("to_station_id", "end_time", 0))).alias("e")).select("e.*")
    days = events.groupBy("station_id", "day").agg(
        F.sum("departure").alias("departures"), F.sum("arrival").alias("arrivals")) \
        .withColumn("net_change", F.col("arrivals") - F.col("departures"))
    so_far = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("running_balance", F.sum("net_change").over(so_far))


def trip_violations(trips: DataFrame) -> DataFrame:
    """Distinct (trip_id, rule) pairs for broken key, length and NOT NULL rules.

    One aggregation per trip id finds every rule at once: how many rows share
    the id, and whether any of its rows has an over-long text or a missing
    required value.
    """
    checks = {f"{c}_length": length_over(c, n) for c, n in TEXT_LIMITS.items()}
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    checks["not_null"] = missing
    per_trip = trips.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.max(cond).alias(rule) for rule, cond in checks.items()])
    rules = [F.when(F.col("_rows") > 1, F.lit("duplicate_key"))] + \
        [F.when(F.col(rule), F.lit(rule)) for rule in checks]
    return (per_trip.select("trip_id", F.explode(F.array(*rules)).alias("rule"))
            .where(F.col("rule").isNotNull())
            .select(F.col("trip_id").cast("long").alias("trip_id"), "rule"))


def read_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Trip CSV files (header, empty field for NULL) read with the declared types."""
    return (spark.read.schema(schemas.TRIPS).option("header", "true")
            .option("recursiveFileLookup", "true")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .option("quote", '"').option("escape", '"')
            .option("mode", "FAILFAST").csv(path))


def load_trips(spark: SparkSession, path: str, table: str, location: str) -> tuple[DataFrame, int]:
    """Create the trips table if absent, append the valid rows, count the rejected ones.

    Rows missing any required value are rejected. The primary key is declared
    but not enforced, so repeated trips are loaded as they are.
    """
    create_table(spark, table, schemas.TRIPS, location)
    rows = read_trip_files(spark, path)
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    # The rejected rows are counted while the valid ones are written: one read.
    seen = Observation("trips_load")
    flagged = rows.withColumn("_rejected", missing) \
        .observe(seen, F.count_if(F.col("_rejected")).alias("rejected"))
    flagged.where(~F.col("_rejected")).drop("_rejected").write.insertInto(table)
    return spark.table(table), int(seen.get["rejected"])


# Jobs over a folder holding the trips table as Parquet.

def station_traffic_job(spark: SparkSession, source_dir: str) -> DataFrame:
    database = run_database(spark, "traffic")
    return rebuild_station_traffic(spark, parquet_table(spark, source_dir, "trips"),
                                   f"{database}.station_traffic", new_run_dir(spark, "traffic"))


def station_daily_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return station_daily_balance(parquet_table(spark, source_dir, "trips"))


def trips_constraint_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_violations(parquet_table(spark, source_dir, "trips"))


def new_trips_table(spark: SparkSession) -> tuple[str, str]:
    """A fresh database and location for one trips load."""
    database = run_database(spark, "traffic")
    root = new_run_dir(spark, "traffic")
    return f"{database}.trips", new_version_path(root, "trips")


def load_trips_job(spark: SparkSession, csv_path: str) -> DataFrame:
    table, location = new_trips_table(spark)
    loaded, rejected = load_trips(spark, csv_path, table, location)
    (log.warning if rejected else log.info)("rejected %d trips without a required value", rejected)
    return loaded


