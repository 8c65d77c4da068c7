"""Relational sources read over JDBC in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_column: str,
              num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` with one query per range of ``partition_column``.

    The bounds come from one ``min``/``max`` query; Spark then splits that
    range into ``num_partitions`` strides. The first and last strides are open
    ended and NULL keys go to the first, so no row is lost or read twice.
    """
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN({partition_column}) AS lo, "
                               f"MAX({partition_column}) AS hi FROM {table}")
              .options(**props).load().collect()[0])
    lo, hi = bounds[0], bounds[1]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if lo is None:
        return reader.load()
    return (reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lo)).option("upperBound", str(int(hi) + 1))
            .option("numPartitions", str(num_partitions)).load())
