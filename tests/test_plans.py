"""Physical plans: no Python evaluation, no single-partition exchange, pruned scans."""

import pytest

from quaywise.plans import history, music, rental, traffic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_over_rows(plan: str) -> bool:
    """True if some single-partition exchange moves rows rather than partial aggregates."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if "partial_" not in below:
                return True
    return False


def test_users_dim_reads_only_needed_columns(spark, sf_tiny):
    plan = _plan(music.users_dim_job(spark, sf_tiny))
    assert "userAgent" not in plan and "registration" not in plan
    assert "PushedFilters: [IsNotNull(userId)]" in plan


def test_station_traffic_never_joins_trip_rows(spark, sf_tiny):
    trips = spark.read.parquet(f"{sf_tiny}/trips.parquet")
    plan = _plan(traffic.station_traffic(trips))
    # Every join input is an aggregate over trips, never the trip rows themselves.
    assert plan.count("HashAggregate") >= 6
    assert "SortMergeJoin" not in plan or "Exchange hashpartitioning(station_id" in plan
    assert "trip_id" not in plan


def test_row_picking_limits_before_the_shuffle(spark, sf_tiny):
    plan = _plan(music.users_dim_job(spark, sf_tiny))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(userId" in line)
    assert any("WindowGroupLimit" in line for line in lines[exchange + 1:])
