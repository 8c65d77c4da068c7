"""Reading stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
