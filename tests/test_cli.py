from quaywise.__main__ import JOBS, main
from quaywise.plans import traffic
from tests.oracle import normalized


def test_command_line_writes_a_job_result(spark, sf_tiny, scratch):
    assert "station_traffic" in JOBS and "music_warehouse" in JOBS
    out = f"{scratch}/cli_station_traffic"
    main(["station_traffic", sf_tiny, "--out", out])
    got = normalized(spark.read.parquet(out).collect())
    want = normalized(traffic.station_traffic(spark.read.parquet(f"{sf_tiny}/trips.parquet")).collect())
    assert got == want
