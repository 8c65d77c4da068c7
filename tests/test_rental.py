import pytest

from quaywise.plans import rental, rental_sql
from tests.oracle import assert_same_rows

CASES = [
    (rental.payment_revenue_job, rental_sql.PAYMENT_REVENUE),
    (rental.revenue_preview_job, rental_sql.REVENUE_PREVIEW),
    (rental.dim_date_job, rental_sql.DIM_DATE),
    (rental.dim_customer_job, rental_sql.DIM_CUSTOMER),
    (rental.dim_movie_job, rental_sql.DIM_MOVIE),
    (rental.dim_store_job, rental_sql.DIM_STORE),
    (rental.fact_sales_job, rental_sql.FACT_SALES),
    (rental.fact_sales_orphans_job, rental_sql.FACT_SALES_ORPHANS),
    (rental.rental_constraint_check_job, rental_sql.RENTAL_CONSTRAINT_CHECK),
    (rental.rental_warehouse_job, rental_sql.RENTAL_TABLE_COUNTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rental_queries_match_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("job,sql", CASES[2:8], ids=[c[0].__name__ for c in CASES[2:8]])
def test_rental_queries_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_features_text(spark):
    from pyspark.sql import functions as F
    from quaywise.functions.text import array_to_text
    df = spark.createDataFrame(
        [(["Trailers", "Deleted Scenes"],), ([],), (None,), (["a,b", 'q"x', ""],)],
        "a array<string>")
    got = [r[0] for r in df.select(array_to_text(F.col("a"))).collect()]
    assert got == ['{Trailers,"Deleted Scenes"}', "{}", None, '{"a,b","q\\"x",""}']


def test_date_key_and_week_edges(spark):
    from pyspark.sql import functions as F
    from quaywise.functions.time import date_key, is_weekend, iso_week
    df = spark.createDataFrame([("2025-02-15",), ("2025-12-29",), ("2017-01-01",), ("2025-11-30",)],
                               "d string").select(F.to_date("d").alias("d"))
    rows = df.select(date_key("d"), iso_week("d"), is_weekend("d")).collect()
    assert [tuple(r) for r in rows] == [(20250215, 7, True), (20251229, 1, False),
                                        (20170101, 52, True), (20251130, 48, True)]


def test_rental_warehouse_rerun_keeps_rows_and_keys(spark, sf_tiny, scratch):
    import datetime
    src = rental.sources(spark, sf_tiny)
    day = datetime.date(2026, 1, 31)
    root = f"{scratch}/rental_rerun"
    first = sorted(tuple(r) for r in rental.rental_warehouse(spark, src, "rental_rerun", root, day).collect())
    fact = sorted(tuple(r) for r in spark.table("rental_rerun.factSales").collect())
    second = sorted(tuple(r) for r in rental.rental_warehouse(spark, src, "rental_rerun", root, day).collect())
    assert first == second
    assert sorted(tuple(r) for r in spark.table("rental_rerun.factSales").collect()) == fact
    dims = spark.table("rental_rerun.dimStore").select("start_date", "end_date").distinct().collect()
    assert [tuple(r) for r in dims] == [(day, day)]
