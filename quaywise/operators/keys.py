"""Find the keys of tables that declare none, and the columns that refer to them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywise.plans.concurrent import run_all

SKETCH_BITS = 14
SURELY_REPEATED = 0.9  # a sketch of distinct values is never off by a tenth
COLUMNS = "rule string, table_name string, column_name string, ref_table string, ref_column string, dangling_rows bigint"


def unique_columns(table: DataFrame) -> list[str]:
    """Columns without NULL and without a value that occurs twice.

    One pass counts rows and sketches the distinct values of every column. Only columns
    that may be unique by their sketch are then grouped by value, which settles it.
    """
    flat = [f.name for f in table.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    if not flat:
        return []
    sketches = [F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(F.col(f"`{c}`")), SKETCH_BITS)) for c in flat]
    rows, *rest = table.agg(F.count("*"), *[F.count(F.col(f"`{c}`")) for c in flat], *sketches).first()
    filled, distinct = rest[:len(flat)], rest[len(flat):]
    likely = [c for c, n, d in zip(flat, filled, distinct, strict=True)
              if rows and n == rows and d >= SURELY_REPEATED * rows]
    repeated = {c: table.groupBy(F.col(f"`{c}`")).count().where("count > 1") for c in likely}
    found = run_all({c: (lambda c=c: repeated[c].isEmpty()) for c in likely})
    return [c for c in likely if found[c]]


def named_after(column: str, key: str) -> bool:
    """Serial numbers overlap by chance, so a reference must also carry the key's name."""
    return column == key or column.endswith(f"_{key}")


def keys_and_references(tables: Mapping[str, DataFrame], dangling_share: float = 0.02) -> DataFrame:
    """One row per key and one per reference to a key of another table.

    A column refers to a key of its type if it is named after it and at most
    ``dangling_share`` of its filled rows hold a value that the key lacks; these rows
    are counted. Columns are counted per value first, so a frequent value costs one row.
    """
    spark = next(iter(tables.values())).sparkSession
    found = run_all({name: (lambda df=df: unique_columns(df)) for name, df in tables.items()})
    keys = [(t, k) for t, columns in found.items() for k in columns]
    pairs = [(t, f.name, other, key) for t, df in tables.items() for f in df.schema.fields for other, key in keys
             if other != t and named_after(f.name, key) and tables[other].schema[key].dataType == f.dataType]

    def dangling(table: str, column: str, other: str, key: str) -> DataFrame:
        values = tables[table].where(F.col(f"`{column}`").isNotNull()).groupBy(F.col(f"`{column}`").alias("value")) \
            .agg(F.count("*").alias("n"))
        known = tables[other].select(F.col(f"`{key}`").alias("value"), F.lit(True).alias("known"))
        lost = F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0))
        return values.join(known, "value", "left").agg(lost.alias("dangling_rows"), F.sum("n").alias("filled")).select(
            F.lit("foreign_key").alias("rule"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(other).alias("ref_table"), F.lit(key).alias("ref_column"), "dangling_rows", "filled")

    declared = spark.createDataFrame([("primary_key", t, k, None, None, None) for t, k in keys], COLUMNS)
    if not pairs:
        return declared
    checked = reduce(DataFrame.unionAll, [dangling(*pair) for pair in pairs])
    return declared.unionAll(checked.where(F.col("dangling_rows") <= F.col("filled") * dangling_share).drop("filled"))
