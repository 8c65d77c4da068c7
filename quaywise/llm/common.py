"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywise.session import new_run_dir

BROADCAST_IDS = 4_000_000


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    A column used inside a lambda is recomputed for every element; a lambda
    variable is not, so the value is passed as the only element of an array.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Later steps then restart from the files rather than from the lineage, and
    a column computed at random or from partition numbers keeps its value.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def constant_longs(values: Sequence[int]) -> Column:
    """A constant array<bigint>, passed as one text literal to keep plans small."""
    return F.split(F.lit(",".join(str(v) for v in values)), ",").cast("array<bigint>")


def count_below(bounds: Sequence[int], key: Column) -> Column:
    """How many of the ascending ``bounds`` are smaller than ``key`` (binary search)."""
    steps = [1 << b for b in reversed(range(max(len(bounds), 1).bit_length()))]
    table = constant_longs(bounds)

    def probe(low: Column, step: Column) -> Column:
        return F.when(F.get(table, low + step - 1) < key, low + step).otherwise(low)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), probe)


def rows_with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``.

    Up to ``BROADCAST_IDS`` ids (32 MB) are sent to every task, so that texts stay where
    they are; beyond that both sides are joined by a shuffle.
    """
    wanted = stored(ids.where("doc_id IS NOT NULL").distinct(), "ids")
    small = wanted.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(wanted) if small else wanted, "doc_id", "left_semi").select(
        *[F.col(f"`{c}`") for c in docs.columns])
