"""Gap-free serial numbers in a total order, computed in parallel.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the ordering (with a hash of the whole
row as the last tiebreaker: rows sharing a key spread over many partitions, and a
task that runs again sends every row where it went before) and sorted inside each partition. Range boundaries are sampled and
could differ if the plan ran twice, so the sorted rows are written once to a
table in the shared working folder, each with its partition number and its
position inside the partition; that table also cuts the lineage. Each
partition is then counted from that table; the counts (one number per
partition, not per row) become running offsets, and a row's number is its
partition's offset plus its position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywise.session import new_run_dir


def _sort_order(c: Column | str) -> Column:
    """Ascending with NULLs last unless the caller gave an explicit sort order."""
    if isinstance(c, str):
        return F.col(f"`{c}`").asc_nulls_last()
    return c


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str,
                      start: int = 1, num_partitions: int | None = None,
                      seed: int = 17, work_dir: str | None = None,
                      keep: Sequence[str] | None = None) -> DataFrame:
    """Add column ``name`` numbering all rows ``start..start+N-1`` in ``order``.

    Rows equal in every ordering column take their numbers in any order. The
    sorted rows are stored under ``work_dir`` (by default a new folder below
    the shared working folder), so the result is stable across actions.
    ``keep`` names the columns to return (all by default); only those are
    written, although every ordering column takes part in the sort.
    """
    spark = df.sparkSession
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    path = work_dir or new_run_dir(spark, "numbering")
    sort_cols = [_sort_order(c) for c in order]
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    kept = list(keep) if keep is not None else list(df.columns)
    (df.withColumn("_tie", F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns]))
     .repartitionByRange(n, *sort_cols, F.col("_tie"))
     .sortWithinPartitions(*sort_cols, F.col("_tie"))
     .select(*[F.col(f"`{c}`") for c in kept],
             part.alias("_part"), position.alias("_pos"))
     .write.parquet(path))
    fields = {f.name: f for f in df.schema.fields}
    schema = T.StructType([fields[c] for c in kept] + [T.StructField("_part", T.IntegerType()),
                                                       T.StructField("_pos", T.LongType())])
    stored = spark.read.schema(schema).parquet(path)
    by_part = dict((r["_part"], r["count"]) for r in stored.groupBy("_part").count().collect())
    offsets, running = [], start
    for p in range(max(by_part, default=-1) + 1):
        offsets.append(running)
        running += by_part.get(p, 0)
    # One offset per range partition, passed as a single text literal that the
    # optimizer folds into a constant array: one value looked up per row.
    table = F.split(F.lit(",".join(str(o) for o in offsets) or "0"), ",").cast("array<bigint>")
    offset = F.element_at(table, F.col("_part") + 1)
    return stored.select(*[F.col(f"`{c}`") for c in kept],
                         (offset + F.col("_pos")).alias(name))


def next_key_start(existing: DataFrame | None, key: str) -> int:
    """First free serial key after an existing table's largest (1 when empty)."""
    if existing is None:
        return 1
    top = existing.agg(F.max(F.col(f"`{key}`")).alias("m")).collect()[0]["m"]
    return 1 if top is None else int(top) + 1


def surrogate_key(batch: DataFrame, existing: DataFrame | None, key: str,
                  order: Sequence[Column | str]) -> DataFrame:
    """Serial keys for a new batch, continuing after the existing table's largest key."""
    return global_row_number(batch, order, key, start=next_key_start(existing, key))
