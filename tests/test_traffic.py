from quaywise.plans import traffic, traffic_sql
from tests.oracle import assert_same_rows


def test_station_traffic(spark, sf_small, odd_dir):
    assert_same_rows(traffic.station_traffic_job(spark, sf_small), traffic_sql.STATION_TRAFFIC, sf_small)
    assert_same_rows(traffic.station_traffic_job(spark, odd_dir), traffic_sql.STATION_TRAFFIC, odd_dir)


def test_trip_rules(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        assert_same_rows(traffic.trips_constraint_check_job(spark, d),
                         traffic_sql.TRIPS_CONSTRAINT_CHECK, d)


def test_trip_rules_on_built_rows(spark):
    rows = [
        (1, "2025-05-01 10:00:00", "2025-05-01 10:10:00", 5, "600.00", 1, "A", 2, "B", "Subscriber", "Unknown", 1990),
        (1, "2025-05-01 10:00:00", "2025-05-01 10:10:00", 5, "600.00", 1, "A", 2, "B", "Subscriber", "Unknown", 1990),
        (2, "2025-05-01 11:00:00", None, 5, "60.00", 1, "x" * 101, 2, "B", None, None, None),
        (3, "2025-05-01 11:00:00", "2025-05-01 11:01:00", 5, "60.00", 1, "Ö" * 100, 2, "B", None, "Male", None),
    ]
    df = spark.createDataFrame(rows, "trip_id long, start_time string, end_time string, bikeid long, "
                               "tripduration string, from_station_id long, from_station_name string, "
                               "to_station_id long, to_station_name string, usertype string, "
                               "gender string, birthyear int")
    df = df.selectExpr("trip_id", "cast(start_time as timestamp_ntz) start_time",
                       "cast(end_time as timestamp_ntz) end_time", "bikeid",
                       "cast(tripduration as decimal(16,2)) tripduration", "from_station_id",
                       "from_station_name", "to_station_id", "to_station_name", "usertype", "gender",
                       "birthyear")
    got = sorted(tuple(r) for r in traffic.trip_violations(df).collect())
    assert got == [(1, "duplicate_key"), (1, "gender_length"),
                   (2, "from_station_name_length"), (2, "not_null")]


def test_station_traffic_keeps_renamed_station(spark):
    df = spark.createDataFrame(
        [(1, "One", 2), (1, "One (old)", 2), (2, "Two", 1), (3, "Three", 1)],
        "from_station_id long, from_station_name string, to_station_id long")
    got = sorted(tuple(r) for r in traffic.station_traffic(df).collect())
    # Station 3 only sends bikes, so it drops out.
    assert got == [(1, "One", 2, 2), (1, "One (old)", 2, 2), (2, "Two", 1, 2)]


def test_trip_load_rejects_missing_required_values(spark, scratch):
    import os
    folder = f"{scratch}/trip_csv"
    os.makedirs(folder)
    # Made-up trips for the test; the second lacks its end time.
    with open(f"{folder}/trips.csv", "w") as fh:
        fh.write("trip_id,start_time,end_time,bikeid,tripduration,from_station_id,from_station_name,"
                 "to_station_id,to_station_name,usertype,gender,birthyear\n")
        fh.write("1,2025-05-01 10:00:00.250000,2025-05-01 10:10:00,5,600.00,1,A ,2,B,,,\n")
        fh.write("2,2025-05-01 11:00:00,,5,60.00,1,A,2,B,Customer,Unknown,1900\n")
        fh.write("1,2025-05-01 10:00:00.250000,2025-05-01 10:10:00,5,600.00,1,A ,2,B,,,\n")
    spark.sql("CREATE DATABASE IF NOT EXISTS trips_t")
    loaded, rejected = traffic.load_trips(spark, folder, "trips_t.trips", f"{scratch}/trips_t/trips")
    rows = loaded.collect()
    assert rejected == 1 and len(rows) == 2
    assert rows[0]["from_station_name"] == "A " and rows[0]["start_time"].microsecond == 250000
    assert rows[0]["usertype"] is None
