from quaywise.plans import music, rental
from tests.oracle import duck, normalized


def test_results_ignore_session_time_zone(spark, sf_tiny):
    jobs = [music.time_dim_job, music.users_dim_job, rental.dim_date_job,
            rental.payment_revenue_job, music.time_dim_incremental_job]
    before = [normalized(job(spark, sf_tiny).collect()) for job in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [normalized(job(spark, sf_tiny).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_sales_total_equals_matched_payments(spark, sf_small):
    fact = rental.fact_sales_job(spark, sf_small)
    got = fact.agg({"sales_amount": "sum"}).collect()[0][0]
    want = duck(sf_small).sql(
        "SELECT sum(p.amount) FROM payment p JOIN rental r ON p.rental_id = r.rental_id "
        "JOIN inventory i ON r.inventory_id = i.inventory_id").fetchall()[0][0]
    assert got == want
