"""Later batches for the rental star schema, and a sales report over it."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.functions.casting import cast_to_schema
from quaywise.operators.numbering import next_key_start, surrogate_key
from quaywise.plans import rental, schemas
from quaywise.plans.concurrent import run_all
from quaywise.session import new_run_dir
from quaywise.sinks.releases import Releases
from quaywise.sinks.tables import batch_name, run_database

log = logging.getLogger(__name__)

STILL_VALID = datetime.date(9999, 12, 31)
VERSION_COLUMNS = ["customer_key", "start_date", "end_date"]
TABLES = ["dimDate", "dimCustomer", "dimMovie", "dimStore", "factSales"]

# The incremental job's stored tables cover the payments before this day; the later ones are its batch.
BATCH_START = datetime.date(2026, 7, 1)


def fold_customers(stored: DataFrame, snapshot: DataFrame, as_of: datetime.date) -> DataFrame:
    """Fold a later customer snapshot into a dimension that keeps every version.

    Both have the customer dimension's columns. A version is valid from its
    ``start_date`` up to, not including, its ``end_date``. A customer who differs
    from the version still valid gets that version closed and a new one opened; new
    customers get their first. Customers missing from the snapshot stay as they are.
    New versions take the next free keys by customer id. The same snapshot folded in
    again changes nothing.
    """
    values = [c for c in stored.columns if c not in VERSION_COLUMNS]
    valid = stored.where(F.col("end_date") == F.lit(STILL_VALID)).select(*values)
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"v.{c}")) for c in values]
    changed = snapshot.select(*values).alias("s").join(valid.alias("v"), same, "left_anti")
    opened = surrogate_key(changed, stored, "customer_key", ["customer_id"])
    replaced = opened.select("customer_id", F.lit(True).alias("_replaced"))
    ends = F.when(F.col("_replaced") & (F.col("end_date") == F.lit(STILL_VALID)), F.lit(as_of)) \
        .otherwise(F.col("end_date"))
    kept = stored.join(replaced, "customer_id", "left").withColumn("end_date", ends)
    fresh = opened.withColumns({"start_date": F.lit(as_of), "end_date": F.lit(STILL_VALID)})
    return kept.select(*stored.columns).unionByName(fresh.select(*stored.columns))


def sales_cube(sales: DataFrame, customers: DataFrame, movies: DataFrame) -> DataFrame:
    """Number and sum of sales by month, customer country and film rating, with all subtotals.

    ``by_month``, ``by_country`` and ``by_rating`` tell a total from a missing value.
    Sales are summed per finest group first, so only those few rows are repeated for
    the eight groupings.
    """
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    described = (sales.join(customers.select("customer_key", "country"), "customer_key", "left")
                 .join(movies.select("movie_key", "rating"), "movie_key", "left"))
    finest = described.groupBy(F.trunc(day, "month").alias("month"), "country", "rating").agg(
        F.count("*").alias("n"), F.sum("sales_amount").alias("amount"))
    cube = finest.cube("month", "country", "rating").agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in ("month", "country", "rating")],
        F.sum("n").alias("sales"), F.sum("amount").cast("decimal(15,2)").alias("revenue"))
    return cube.select("by_month", "by_country", "by_rating", "month", "country", "rating", "sales", "revenue")


def add_payments(spark: SparkSession, payments: DataFrame, src: dict[str, DataFrame],
                 database: str, root: str) -> DataFrame:
    """Fold later payments into the published rental tables; returns row counts per table.

    New dates and sales are added, and readers see both at once; customers, movies and
    stores stay as they are. Until then nothing counts as stored, so a batch that failed
    leaves no gap in the keys and can be loaded again, also after other batches. A batch
    is known by the hash of its rows; one that was loaded before changes nothing.
    """
    releases = Releases(spark, database, root)
    since = releases.current()
    stored = run_all({t: (lambda t=t: spark.table(f"{database}.{t}").count()) for t in TABLES})
    added = dict.fromkeys(TABLES, 0)
    name = batch_name(payments)
    if not spark.table(f"{database}.payment_batches").where(F.col("batch") == name).first():
        start = next_key_start(spark.table(f"{database}.factSales"), "sales_key")
        dates = rental.dim_date(payments).join(spark.table(f"{database}.dimDate"), "date_key", "left_anti")
        written = {
            "dimDate": releases.write("dimDate", cast_to_schema(dates, schemas.DIM_DATE)),
            "factSales": releases.write("factSales", cast_to_schema(
                rental.fact_sales(payments, src["rental"], src["inventory"], start), schemas.FACT_SALES)),
        }
        new = {t: spark.read.parquet(path) for t, path in written.items()}
        dimensions = [spark.table(f"{database}.{t}") for t in TABLES[:4]]
        dimensions[0] = dimensions[0].unionByName(new["dimDate"])
        for lost in rental.orphan_summary(rental.fact_sales_orphans(new["factSales"], *dimensions)).collect():
            log.warning("%d new sales refer to %d missing keys of the %s dimension",
                        lost["fact_rows"], lost["missing_keys"], lost["dimension"])
        added |= {t: rows.count() for t, rows in new.items()}
        written["payment_batches"] = releases.write(
            "payment_batches", spark.createDataFrame([(name,)], schemas.PAYMENT_BATCHES))
        releases.publish({}, written, since)
    return spark.createDataFrame([(t, stored[t], added[t], stored[t] + added[t]) for t in TABLES],
                                 "table_name string, stored_rows bigint, added_rows bigint, row_count bigint")


# Jobs over a folder holding the normalised rental tables as Parquet.

def sales_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = rental.sources(spark, source_dir)
    return sales_cube(rental.sales_rows(src["payment"], src["rental"], src["inventory"]),
                      rental.dim_customer(src["renter"], src["address"], rental.load_date()),
                      rental.dim_movie(src["film"], src["film_language"]))


def rental_warehouse_incremental_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the tables over the earlier payments, then fold in the later ones."""
    src = rental.sources(spark, source_dir)
    later = F.col("payment_date") >= F.lit(BATCH_START).cast("timestamp_ntz")
    database, root = run_database(spark, "rental"), new_run_dir(spark, "rental")
    rental.rental_warehouse(spark, src | {"payment": src["payment"].where(~later)}, database, root, BATCH_START)
    return add_payments(spark, src["payment"].where(later), src, database, root)
