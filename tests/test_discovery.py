"""Moved bikes, similar titles, undeclared keys and column profiles against plain versions. Rows are made up."""

import datetime
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quaywise.operators.keys import keys_and_references
from quaywise.operators.profile import profile_columns
from quaywise.plans import  relocations, rental
from tests.oracle import assert_same_rows


def test_relocations_match_sql(spark, sf_tiny, odd_dir):
    for folder in (sf_tiny, odd_dir):
        assert_same_rows(relocations.bike_relocations_job(spark, folder), relocations.BIKE_RELOCATIONS, folder)


def test_relocations_with_ties_and_trips_that_end_early(spark):
    rng = random.Random(3)
    day = datetime.datetime(2025, 5, 1)

    def at(hour):
        return day + datetime.timedelta(hours=hour)

    trips = [(i, rng.randint(1, 3), at(s := rng.randint(0, 30)), at(s + rng.randint(-1, 4)), rng.randint(1, 4),
              rng.randint(1, 4)) for i in range(150)]
    expected = []
    for i, bike, start, _, origin, _ in trips:
        earlier = [(t[3], t[0], t[5]) for t in trips if t[1] == bike and t[0] != i and t[3] <= start]
        if earlier and max(earlier)[2] != origin:
            expected.append((i, bike, max(earlier)[2], max(earlier)[0], origin, start))
    df = spark.createDataFrame(trips + trips[:9], "trip_id bigint, bikeid bigint, start_time timestamp_ntz, "
                               "end_time timestamp_ntz, from_station_id bigint, to_station_id bigint")
    assert sorted(map(tuple, relocations.bike_relocations(df).collect())) == expected


def sequences(text):
    return {text[i:i + 3] for i in range(len(text) - 2)}


def test_keys_and_references_of_the_rental_source(spark, sf_tiny):
    src = rental.sources(spark, sf_tiny)
    got = {tuple(r) for r in keys_and_references(src).collect()}
    data = {t: [r.asDict() for r in df.collect()] for t, df in src.items()}
    expected, keys = set(), []
    for table, rows in data.items():
        for c in src[table].columns:
            values = [str(r[c]) for r in rows if r[c] is not None]
            if rows and len(set(values)) == len(rows) and src[table].schema[c].dataType.typeName() != "array":
                keys.append((table, c))
                expected.add(("primary_key", table, c, None, None, None))
    for table, rows in data.items():
        for c, (other, key) in itertools.product(src[table].columns, keys):
            values = [r[c] for r in rows if r[c] is not None]
            if other == table or not values or not (c == key or c.endswith("_" + key)) \
                    or src[table].schema[c].dataType != src[other].schema[key].dataType:
                continue
            known = {r[key] for r in data[other]}
            lost = sum(v not in known for v in values)
            if lost <= 0.02 * len(values):
                expected.add(("foreign_key", table, c, other, key, lost))
    assert got == expected and len(keys) >= 9


def test_profile_of_empty_columns(spark):
    df = spark.createDataFrame([(None, None, None)] * 3, "a string, b int, c double")
    for frame, n in ((df, 3), (df.where(F.lit(False)), 0)):
        got = [tuple(r) for r in profile_columns(frame).collect()]
        assert got == [("a", 0, 0, None, None, None, []), ("b", 0, 0, None, None, None, []),
                       ("c", 0, 0, None, None, None, None)]
