"""Keyed tables: loading with last-write-wins, merging later batches.

A DataFrame has no write order, so "last" is always an explicit ordering.
Merges are plain anti-joins and full outer joins on the key. When the batch's
keys are small, Spark broadcasts them and the stored table is only scanned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.operators.pick import greatest_per_key


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key parts are all present, and the rejected rows with a NULL part."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(f"`{k}`").isNull()
    return df.where(~any_null), df.where(any_null)


def keyed_upsert(current: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A key present in the (reduced) batch takes the batch's row; others keep theirs.

    Replaying the same batch gives the same table.
    """
    cols = current.columns
    missing = [c for c in batch.columns if c not in cols]
    if missing:
        raise ValueError(f"batch columns not in the table: {missing}")
    untouched = current.join(batch.select(*keys), list(keys), "left_anti")
    return untouched.select(*cols).unionByName(batch.select(*cols))


def greatest_upsert(current: DataFrame, batch: DataFrame, keys: Sequence[str],
                    order: Sequence[str], rest: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, whichever of the stored and batch rows is greatest by ``order``.

    The merge is a maximum, so it is idempotent and order-free: any split of the
    input into batches, and any replay of a batch, gives the same table.
    """
    cols = current.columns
    merged = current.select(*cols).unionByName(batch.select(*cols))
    return greatest_per_key(merged, keys, order, rest).select(*cols)


def partial_upsert(current: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a batch that supplies only some columns.

    Keys in both take the batch's supplied columns (an explicit NULL included)
    and keep stored values for the omitted ones; new keys get NULL for omitted
    columns; keys only in the table are unchanged.
    """
    cols = current.columns
    unknown = [c for c in batch.columns if c not in cols]
    if unknown:
        raise ValueError(f"batch columns not in the table: {unknown}")
    c = current.withColumn("_stored", F.lit(True))
    b = batch.withColumn("_batch", F.lit(True))
    joined = c.alias("c").join(b.alias("b"), list(keys), "full_outer")
    out = []
    for name in cols:
        if name in keys:
            out.append(F.col(f"`{name}`"))
        elif name in batch.columns:
            out.append(F.when(F.col("_batch").isNotNull(), F.col(f"b.`{name}`"))
                       .otherwise(F.col(f"c.`{name}`")).alias(name))
        else:
            out.append(F.col(f"c.`{name}`").alias(name))
    return joined.select(*out)
