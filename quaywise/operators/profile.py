"""Column profiles and type reports.

Every statistic is computed in one aggregation pass on the executors; only the
small summary (one value per column) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per column.

    Unlike ``DataFrame.describe`` the statistics stay typed (DOUBLE) and come
    from one pass; NULLs are skipped and the deviation is NULL below two values.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    kinds = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        # Integral columns (epoch milliseconds, ids) average through an exact
        # decimal sum; a double sum over billions of large values drifts.
        if isinstance(kinds.get(c), _INTEGRAL):
            exact_sum = F.sum(F.col(f"`{c}`").cast("decimal(38,0)")).cast("double")
            mean = F.try_divide(exact_sum, F.count(x).cast("double"))
        else:
            mean = F.avg(x)
        aggs += [F.count(x).alias(f"n{i}"), mean.alias(f"a{i}"),
                 F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = ", ".join(f"'{c}', n{i}, a{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(columns))
    return wide.selectExpr(
        f"stack({len(columns)}, {rows}) as (column_name, count, mean, stddev, min, max)"
    ).select("column_name", F.col("count").cast("long"), F.col("mean").cast("double"),
             F.col("stddev").cast("double"), F.col("min").cast("double"),
             F.col("max").cast("double"))


#: Frequent values are reported from a share between the two promised ones, as counts are estimates.
FREQUENT_SHARE = 0.0075
TRACKED_VALUES = 10_000  # estimated counts are off by less than 0.05% of the rows
QUARTILE_ACCURACY = 1_000  # ranks are off by at most a thousandth of the rows


def _filling(rows: Column) -> Callable[[Column], Column]:
    return lambda entry: entry["item"].isNotNull() & (entry["count"] > rows)


def profile_columns(df: DataFrame) -> DataFrame:
    """Filled rows, distinct values, quartiles and frequent values of every column.

    All of it comes from one pass, in sketches of bounded size that tasks merge. Distinct
    values are off by about 1%. Every value that fills more than 1% of a column's filled
    rows is listed, and none that fills less than 0.5%. Quartiles are NULL for other than
    numeric columns, frequent values for columns of fractions.
    """
    aggs, rows = [], []
    for i, field in enumerate(df.schema.fields):
        x = F.col(f"`{field.name}`")
        numeric = isinstance(field.dataType, _NUMERIC)
        listed = not isinstance(field.dataType, (T.FloatType, T.DoubleType, T.DecimalType))
        quartiles = F.percentile_approx(x, [0.25, 0.5, 0.75], QUARTILE_ACCURACY).cast("array<double>")
        frequent = F.call_function("approx_top_k", x, F.lit(int(1 / FREQUENT_SHARE) + 1), F.lit(TRACKED_VALUES))
        distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.when(x.isNotNull(), F.xxhash64(x)), 14))
        aggs += [F.count(x).alias(f"n{i}"), distinct.alias(f"d{i}"),
                 (quartiles if numeric else F.first(F.lit(None).cast("array<double>"))).alias(f"q{i}"),
                 (frequent if listed else F.first(F.lit(None).cast("array<struct<item:string,count:bigint>>"))).alias(f"t{i}")]
        often = F.transform(F.filter(f"t{i}", _filling(F.col(f"n{i}") * FREQUENT_SHARE)), lambda e: e["item"].cast("string"))
        rows.append(F.struct(
            F.lit(field.name).alias("column_name"), F.col(f"n{i}").alias("filled"),
            F.when(F.col(f"n{i}") > 0, F.col(f"d{i}")).otherwise(0).alias("distinct_values"),
            *[F.get(f"q{i}", F.lit(k)).alias(name) for k, name in enumerate(["low_quartile", "median", "high_quartile"])],
            (F.coalesce(often, F.array().cast("array<string>")) if listed else F.lit(None).cast("array<string>"))
            .alias("frequent_values")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


_INT_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def infer_text_types(df: DataFrame) -> DataFrame:
    """Narrowest of int, bigint, double and string holding every non-empty value.

    ``df`` holds text columns (for example a CSV read without a schema). One
    aggregation counts, per column, the non-empty values and how many of them
    fit each type; a column with no values at all is string.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        v = F.col(f"`{c}`")
        present = v.isNotNull() & (v != "")
        whole = v.rlike(_INT_TEXT)
        as_long = F.when(whole, v.try_cast("decimal(38,0)"))
        aggs += [
            F.count_if(present).alias(f"p{i}"),
            F.count_if(present & whole & as_long.between(-2**31, 2**31 - 1)).alias(f"i{i}"),
            F.count_if(present & whole & as_long.between(-2**63, 2**63 - 1)).alias(f"l{i}"),
            F.count_if(present & v.rlike(_NUMBER_TEXT)).alias(f"d{i}"),
        ]
    wide = df.agg(*aggs)
    rows = ", ".join(f"{i}, '{c}', p{i}, i{i}, l{i}, d{i}" for i, c in enumerate(df.columns))
    counted = wide.selectExpr(
        f"stack({len(df.columns)}, {rows}) as (position, column_name, p, i, l, d)")
    kind = (F.when(F.col("p") == 0, "string")
            .when(F.col("i") == F.col("p"), "int")
            .when(F.col("l") == F.col("p"), "bigint")
            .when(F.col("d") == F.col("p"), "double")
            .otherwise("string"))
    return counted.select(F.col("position").cast("int"), "column_name",
                          kind.alias("data_type"))
