import datetime

import pytest
from pyspark.sql import functions as F

from quaywise.operators.select import map_columns
from quaywise.plans import (
    history,
    rental,
    rental_updates,
    traffic,
)


def test_payment_batch_equals_a_full_load_and_can_be_repeated(spark, sf_tiny, scratch):
    src = rental.sources(spark, sf_tiny)
    day = rental_updates.BATCH_START
    later = F.col("payment_date") >= F.lit(day).cast("timestamp_ntz")
    root = f"{scratch}/payment_batch"
    rental.rental_warehouse(spark, src, "payments_full", root, day)
    rental.rental_warehouse(spark, src | {"payment": src["payment"].where(~later)}, "payments_batch", root, day)
    added = [rental_updates.add_payments(spark, src["payment"].where(later), src, "payments_batch", root).collect()
             for _ in range(2)]
    assert sum(r["added_rows"] for r in added[0]) > 0
    assert sum(r["added_rows"] for r in added[1]) == 0
    for table in rental_updates.TABLES:
        full, batch = (sorted(map(str, spark.table(f"{db}.{table}").collect()))
                       for db in ("payments_full", "payments_batch"))
        assert full == batch


def test_customer_versions_open_once(spark, sf_tiny):
    renter, address = (spark.read.parquet(f"{sf_tiny}/{t}.parquet") for t in ("renter", "address"))
    first, second = datetime.date(2026, 1, 1), datetime.date(2026, 7, 1)
    stored = rental.dim_customer(renter.where("customer_id > 3"), address, first) \
        .withColumn("end_date", F.lit(rental_updates.STILL_VALID))
    moved = renter.withColumn("email", F.when(F.col("customer_id") == 5, F.lit(None)).otherwise(F.col("email")))
    snapshot = rental.dim_customer(moved, address, second)
    once = rental_updates.fold_customers(stored, snapshot, second)
    assert once.where("customer_id = 5").count() == 2
    assert once.where(F.col("start_date") == F.lit(second)).count() == 4
    twice = rental_updates.fold_customers(once, snapshot, second)
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))


def test_questions_are_answered_and_their_tables_dropped(spark, sf_tiny, scratch):
    rows = history.history_rows(spark.read.parquet(f"{sf_tiny}/play_log.parquet"))
    answers = history.answer_history_questions(spark, rows, "history_questions", f"{scratch}/questions").collect()
    listeners = sorted(map(str, ((r["first_name"], r["last_name"]) for r in answers if r["question"] == 3)))
    assert listeners == sorted(str(tuple(r)) for r in history.song_listeners(rows).collect())
    assert len([r for r in answers if r["question"] == 1]) == 1
    assert not spark.catalog.listTables("history_questions")


def test_copies_refuse_booleans_as_numbers(spark):
    flags = spark.createDataFrame([(True,)], "flag boolean")
    with pytest.raises(ValueError, match="boolean"):
        map_columns(flags, [("flag", "n", "int")])
