"""Rental star schema: a normalised rental database to four dimensions and a sales fact.

Lookups are flattened with inner joins (customer to address, store to its
manager and the manager's address, film to its languages), and the fact
resolves each payment through its rental to an inventory item. No join carries
a broadcast hint: the small sides (languages, stores) fall under Spark's
broadcast size check on their own, and the large ones (payments, rentals,
renters) are shuffled on their keys. The warehouse job writes every table to a
new version folder, runs the constraint and foreign-key checks on what it
wrote, publishes the dimensions and only then the fact.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.functions.casting import cast_to_schema
from quaywise.functions.text import array_to_text, trim_trailing_spaces
from quaywise.functions.time import date_key, is_weekend, iso_week
from quaywise.operators.constraints import orphan_keys, table_violations, violation_report
from quaywise.operators.keys import keys_and_references
from quaywise.operators.numbering import global_row_number
from quaywise.plans import schemas
from quaywise.plans.concurrent import run_all
from quaywise.session import new_run_dir
from quaywise.sinks.releases import Releases
from quaywise.sinks.tables import (
    run_database,
    create_table,
    insert_by_position,
    new_version_path,
    use_namespace,
    write_version,
)
from quaywise.sources.tables import parquet_table

log = logging.getLogger(__name__)

SOURCE_TABLES = ["payment", "rental", "inventory", "film", "film_language", "renter",
                 "address", "store", "staff"]


def load_date() -> datetime.date:
    """Today's date in UTC, used once per job for the validity dates."""
    return datetime.datetime.now(datetime.timezone.utc).date()


def payment_revenue(payment: DataFrame) -> DataFrame:
    """Each payment's time and amount, one row per payment, no aggregation."""
    return payment.select(F.col("payment_date").alias("date"), F.col("amount").alias("revenue"))


def revenue_preview(revenue: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` revenue rows by date, then amount, with their position.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one merge
    of at most ``n`` rows per partition.
    """
    top = revenue.orderBy("date", "revenue").limit(n)
    position = Window.orderBy("date", "revenue")
    return top.select(F.row_number().over(position).cast("int").alias("rank"), "date", "revenue")


def dim_date(payment: DataFrame) -> DataFrame:
    """One row per calendar date that has a payment; gaps are not filled."""
    dates = payment.select(F.to_date("payment_date").alias("date")).distinct()
    return dates.select(
        date_key("date").alias("date_key"), "date",
        F.year("date").cast("smallint").alias("year"),
        F.quarter("date").cast("smallint").alias("quarter"),
        F.month("date").cast("smallint").alias("month"),
        F.dayofmonth("date").cast("smallint").alias("day"),
        iso_week("date").cast("smallint").alias("week"),
        is_weekend("date").alias("is_weekend"))


def dim_customer(renter: DataFrame, address: DataFrame, as_of: datetime.date) -> DataFrame:
    """Renters with their address, city and country flattened in (inner join)."""
    r = renter.select("customer_id", "first_name", "last_name", "email", "address_id",
                      "active", "create_date")
    a = address.select("address_id", "address", "address2", "district", "city", "country",
                       "postal_code", "phone")
    joined = r.join(a, "address_id", "inner")
    return joined.select(
        F.col("customer_id").cast("long").alias("customer_key"),
        F.col("customer_id").cast("long").alias("customer_id"),
        "first_name", "last_name", "email", "address", "address2", "district", "city",
        "country", "postal_code", "phone", F.col("active").cast("smallint").alias("active"),
        F.col("create_date").cast("timestamp_ntz").alias("create_date"),
        F.lit(as_of).alias("start_date"), F.lit(as_of).alias("end_date"))


def dim_movie(film: DataFrame, language: DataFrame) -> DataFrame:
    """Films with their language (inner) and optional original language (left) named."""
    lang = language.select(F.col("language_id"),
                           trim_trailing_spaces("name").alias("language"))
    orig = language.select(F.col("language_id").alias("original_language_id"),
                           trim_trailing_spaces("name").alias("original_language"))
    f = film.select("film_id", "title", "description", "release_year", "language_id",
                    "original_language_id", "rental_duration", "length", "rating",
                    "special_features")
    joined = f.join(lang, "language_id", "inner").join(orig, "original_language_id", "left")
    return joined.select(
        F.col("film_id").cast("long").alias("movie_key"),
        F.col("film_id").cast("long").alias("film_id"), "title", "description",
        F.col("release_year").cast("int").alias("release_year"), "language",
        "original_language",
        F.col("rental_duration").cast("smallint").alias("rental_duration"),
        F.col("length").cast("smallint").alias("length"), "rating",
        array_to_text("special_features").alias("special_features"))


def dim_store(store: DataFrame, staff: DataFrame, address: DataFrame,
              as_of: datetime.date) -> DataFrame:
    """Stores with the manager's name and, as the source model defines it, the manager's address."""
    s = store.select("store_id", F.col("manager_staff_id"))
    m = staff.select(F.col("staff_id").alias("manager_staff_id"),
                     F.col("first_name").alias("manager_first_name"),
                     F.col("last_name").alias("manager_last_name"),
                     F.col("address_id"))
    a = address.select("address_id", "address", "address2", "district", "city", "country",
                       "postal_code")
    joined = s.join(m, "manager_staff_id", "inner").join(a, "address_id", "inner")
    return joined.select(
        F.col("store_id").cast("long").alias("store_key"),
        F.col("store_id").cast("long").alias("store_id"),
        "address", "address2", "district", "city", "country", "postal_code",
        "manager_first_name", "manager_last_name",
        F.lit(as_of).alias("start_date"), F.lit(as_of).alias("end_date"))


SALES_ORDER = ["date_key", "customer_key", "movie_key", "store_key", "sales_amount"]


def sales_rows(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Unnumbered sales: payments resolved through their rental to an inventory item."""
    p = payment.select("rental_id", "customer_id", "amount", "payment_date")
    r = rental.select("rental_id", "inventory_id")
    i = inventory.select("inventory_id", "film_id", "store_id")
    joined = p.join(r, "rental_id", "inner").join(i, "inventory_id", "inner")
    return joined.select(
        date_key("payment_date").alias("date_key"),
        F.col("customer_id").cast("long").alias("customer_key"),
        F.col("film_id").cast("long").alias("movie_key"),
        F.col("store_id").cast("long").alias("store_key"),
        F.col("amount").cast("decimal(5,2)").alias("sales_amount"))


def fact_sales(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
               start: int = 1) -> DataFrame:
    """Sales fact numbered 1..N in (date, customer, movie, store, amount) order."""
    numbered = global_row_number(sales_rows(payment, rental, inventory), SALES_ORDER,
                                 "sales_key", start=start)
    return numbered.select("sales_key", *SALES_ORDER)


def fact_sales_orphans(fact: DataFrame, dates: DataFrame, customers: DataFrame,
                       movies: DataFrame, stores: DataFrame) -> DataFrame:
    """Fact key values with no row in their dimension, with their fact row counts."""
    return orphan_keys(fact, {"date": (dates, "date_key"), "customer": (customers, "customer_key"),
                              "movie": (movies, "movie_key"), "store": (stores, "store_key")})


def orphan_summary(orphans: DataFrame) -> DataFrame:
    """Per dimension: how many key values are missing and how many fact rows carry them."""
    return orphans.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("missing_keys"), F.sum("fact_rows").alias("fact_rows"))


# Columns that may hold NULL in each published table; every other column is NOT NULL.
NULLABLE = {
    "dimCustomer": ["active"],
    "dimMovie": ["description", "release_year", "original_language"],
    "dimStore": ["address2", "postal_code"],
    "factSales": [],
    "dimDate": ["is_weekend"],
}
PRIMARY_KEYS = {"dimCustomer": "customer_key", "dimMovie": "movie_key", "dimStore": "store_key",
                "factSales": "sales_key", "dimDate": "date_key"}


def rental_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared NOT NULL and primary-key violations of the five published tables."""
    parts = []
    for name, df in tables.items():
        required = [c for c in df.columns if c not in NULLABLE[name]]
        parts.append(table_violations(df, name, required, [PRIMARY_KEYS[name]]))
    return violation_report(parts)


def build_rental_tables(src: dict[str, DataFrame], as_of: datetime.date) -> dict[str, DataFrame]:
    return {
        "dimDate": dim_date(src["payment"]),
        "dimCustomer": dim_customer(src["renter"], src["address"], as_of),
        "dimMovie": dim_movie(src["film"], src["film_language"]),
        "dimStore": dim_store(src["store"], src["staff"], src["address"], as_of),
        "factSales": fact_sales(src["payment"], src["rental"], src["inventory"]),
    }


DECLARED = {"dimDate": schemas.DIM_DATE, "dimCustomer": schemas.DIM_CUSTOMER,
            "dimMovie": schemas.DIM_MOVIE, "dimStore": schemas.DIM_STORE,
            "factSales": schemas.FACT_SALES}


def rental_warehouse(spark: SparkSession, src: dict[str, DataFrame], database: str, root: str,
                     as_of: datetime.date | None = None, strict: bool = False) -> DataFrame:
    """Build, check and publish the rental star schema; returns rows per table.

    Tables are created if absent with their declared types. All five are
    written to new version folders and checked (constraints and fact foreign
    keys), and readers see all five change at once.
    """
    as_of = as_of or load_date()
    use_namespace(spark, database)
    built = build_rental_tables(src, as_of)
    paths = {name: new_version_path(root, f"{database}.{name}") for name in built}
    rows = {name: Observation(f"rows_{name}") for name in built}
    run_all({name: (lambda name=name: write_version(
        cast_to_schema(built[name], DECLARED[name]).observe(rows[name], F.count(F.lit(1)).alias("n")),
        paths[name])) for name in built})
    stored = {n: spark.read.parquet(p) for n, p in paths.items()}
    problems = rental_checks(stored).collect()
    orphans = orphan_summary(fact_sales_orphans(
        stored["factSales"], stored["dimDate"], stored["dimCustomer"], stored["dimMovie"],
        stored["dimStore"])).collect()
    if problems or orphans:
        log.warning("rental checks found broken rules %s and missing keys %s", problems, orphans)
    if strict and (problems or orphans):
        raise ValueError(f"rental checks failed: {problems} {orphans}")
    releases = Releases(spark, database, root)
    releases.publish(paths | {"payment_batches": releases.write(
        "payment_batches", spark.createDataFrame([], schemas.PAYMENT_BATCHES))})
    return spark.createDataFrame([(n, int(rows[n].get["n"])) for n in built],
                                 "table_name string, row_count bigint")


# Jobs over a folder holding the normalised rental tables as Parquet.

def sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {n: parquet_table(spark, source_dir, n) for n in SOURCE_TABLES}


def payment_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append payment revenue into a new typed table through its column list."""
    database = run_database(spark, "rental")
    root = new_run_dir(spark, "rental")
    table = f"{database}.test_table"
    create_table(spark, table, schemas.REVENUE, new_version_path(root, table))
    insert_by_position(spark, table, payment_revenue(parquet_table(spark, source_dir, "payment")),
                       ["date", "revenue"])
    return spark.table(table)


def revenue_preview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_preview(payment_revenue(parquet_table(spark, source_dir, "payment")))


def dim_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_date(parquet_table(spark, source_dir, "payment"))


def dim_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_customer(parquet_table(spark, source_dir, "renter"),
                        parquet_table(spark, source_dir, "address"), load_date())


def dim_movie_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_movie(parquet_table(spark, source_dir, "film"),
                     parquet_table(spark, source_dir, "film_language"))


def dim_store_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_store(parquet_table(spark, source_dir, "store"),
                     parquet_table(spark, source_dir, "staff"),
                     parquet_table(spark, source_dir, "address"), load_date())


def fact_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir)
    return fact_sales(src["payment"], src["rental"], src["inventory"])


def fact_sales_orphans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir)
    as_of = load_date()
    return fact_sales_orphans(
        sales_rows(src["payment"], src["rental"], src["inventory"]),
        dim_date(src["payment"]), dim_customer(src["renter"], src["address"], as_of),
        dim_movie(src["film"], src["film_language"]),
        dim_store(src["store"], src["staff"], src["address"], as_of))


def rental_constraint_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rental_checks(build_rental_tables(sources(spark, source_dir), load_date()))


def rental_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    database = run_database(spark, "rental")
    return rental_warehouse(spark, sources(spark, source_dir), database,
                            new_run_dir(spark, "rental"))


def find_keys_and_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keys of the source tables and the columns that refer to them; the source declares none."""
    return keys_and_references(sources(spark, source_dir))
