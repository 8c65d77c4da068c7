"""Appending to relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_sink_autocreate(df: DataFrame, url: str, table: str, properties: dict | None = None,
                         num_partitions: int | None = None) -> None:
    """Append ``df`` to ``table``; Spark creates the table from ``df``'s types if absent.

    ``num_partitions`` caps the number of concurrent connections by coalescing
    before the write.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
