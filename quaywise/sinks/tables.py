"""Catalog tables: creation, position-matched inserts and whole-table replacement.

Every table is an external Parquet table whose data lives in a version folder
below a root the caller chooses. Replacing a table writes a new version folder
first and then repoints the table with one catalog call, so a failed write
leaves the previous table readable, and readers see either the old or the new
rows, never a mix. Superseded version folders are kept for readers that are
still scanning them; removing them is a housekeeping task outside the job.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywise.session import new_run_dir, new_run_name


def use_namespace(spark: SparkSession, name: str, location: str | None = None,
                  set_current: bool = False) -> str:
    """Create a database if absent (optionally at ``location``) and maybe select it."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")
    if set_current:
        spark.catalog.setCurrentDatabase(name)
    return name


def run_database(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named database for one job run, stored in the shared folder."""
    name = new_run_name(prefix)
    return use_namespace(spark, name, location=new_run_dir(spark, f"{prefix}-database"))


def drop_table(spark: SparkSession, name: str, if_exists: bool = True) -> None:
    spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{name}")


def schema_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _layout(bucket_cols: Sequence[str] | None, sort_cols: Sequence[str] | None,
            num_buckets: int | None) -> str:
    if not bucket_cols:
        return ""
    sort = f" SORTED BY ({', '.join(f'`{c}`' for c in sort_cols)})" if sort_cols else ""
    return (f" CLUSTERED BY ({', '.join(f'`{c}`' for c in bucket_cols)}){sort}"
            f" INTO {num_buckets} BUCKETS")


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 bucket_cols: Sequence[str] | None = None, sort_cols: Sequence[str] | None = None,
                 num_buckets: int | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS`` with the declared types, as external Parquet."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl(schema)}) USING parquet"
              f"{_layout(bucket_cols, sort_cols, num_buckets)} LOCATION '{location}'")


def stored_buckets(spark: SparkSession, name: str) -> int | None:
    """The bucket count table ``name`` was created with; None if absent or not bucketed."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Num Buckets'").collect()
    return int(rows[0]["data_type"]) if rows else None


def new_version_path(root: str, table: str) -> str:
    short = table.split(".")[-1]
    return f"{root.rstrip('/')}/{short}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, path: str, bucket_cols: Sequence[str] | None = None,
                  sort_cols: Sequence[str] | None = None, num_buckets: int | None = None) -> None:
    """Write rows to a new folder, grouped into buckets and sorted when asked."""
    if bucket_cols:
        spark = df.sparkSession
        stage = f"_stage_{uuid.uuid4().hex[:12]}"
        # One task per bucket writes one file per bucket.
        dealt = df.repartition(num_buckets, *bucket_cols)
        writer = dealt.write.format("parquet").option("path", path).bucketBy(num_buckets, *bucket_cols)
        if sort_cols:
            writer = writer.sortBy(*sort_cols)
        writer.saveAsTable(stage)
        # The staging entry is external, so dropping it keeps the written files.
        spark.sql(f"DROP TABLE IF EXISTS {stage}")
    else:
        df.write.mode("errorifexists").parquet(path)


def publish_table(spark: SparkSession, df: DataFrame, name: str, root: str,
                  bucket_cols: Sequence[str] | None = None, sort_cols: Sequence[str] | None = None,
                  num_buckets: int | None = None) -> str:
    """Replace table ``name`` whole with ``df``; returns the new version folder.

    The table is created (typed like ``df``) when absent. The new rows are
    written to a fresh folder and the table is repointed only after the write
    succeeded. A bucketed table keeps the bucket count it was created with,
    because readers skip files numbered above it.
    """
    if bucket_cols:
        num_buckets = stored_buckets(spark, name) or num_buckets
    path = new_version_path(root, name)
    write_version(df, path, bucket_cols, sort_cols, num_buckets)
    point_table(spark, name, path, df.schema, bucket_cols, sort_cols, num_buckets)
    return path


def point_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                bucket_cols: Sequence[str] | None = None, sort_cols: Sequence[str] | None = None,
                num_buckets: int | None = None) -> None:
    """Make table ``name`` read the version folder ``path`` (one catalog call).

    A table whose columns or bucket count differ from the new rows is declared
    anew; being external, its files stay.
    """
    def shape(fields: T.StructType) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString()) for f in fields.fields]

    exists = spark.catalog.tableExists(name)
    if exists and (shape(spark.table(name).schema) != shape(schema)
                   or stored_buckets(spark, name) != (num_buckets if bucket_cols else None)):
        drop_table(spark, name)
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        create_table(spark, name, schema, path, bucket_cols, sort_cols, num_buckets)


def append_from_version(spark: SparkSession, name: str, path: str) -> None:
    """Append rows already written to ``path`` into table ``name``.

    Writing the new rows to their own folder first keeps the append itself
    short and never reads the table it is appending to.
    """
    spark.read.parquet(path).write.insertInto(name)


def batch_name(batch: DataFrame) -> str:
    """A name for a batch of rows that depends on its rows alone, not on their order."""
    columns = [F.col(f"`{c}`") for c in batch.columns]
    seen = batch.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()
    return f"{seen[0]}:{seen[1]}"


def insert_by_position(spark: SparkSession, name: str, df: DataFrame,
                       columns: Sequence[str] | None = None) -> None:
    """Append ``df`` through a column list, matching by position and casting.

    Table columns left out of ``columns`` receive typed NULLs.
    """
    target = spark.table(name).schema
    columns = list(columns) if columns is not None else [f.name for f in target.fields]
    if len(columns) != len(df.columns):
        raise ValueError(f"{len(columns)} target columns but {len(df.columns)} values")
    unknown = [c for c in columns if c not in target.fieldNames()]
    if unknown:
        raise ValueError(f"columns not in {name}: {unknown}")
    renamed = df.toDF(*columns)
    full = renamed.select(*[
        (F.col(f"`{f.name}`") if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields])
    full.write.insertInto(name)


def insert_values(spark: SparkSession, name: str, columns: Sequence[str],
                  rows: Sequence[Sequence]) -> None:
    """Insert literal rows through a column list, typed by the table's columns."""
    target = {f.name: f for f in spark.table(name).schema.fields}
    schema = T.StructType([T.StructField(c, target[c].dataType, True) for c in columns])
    insert_by_position(spark, name, spark.createDataFrame([tuple(r) for r in rows], schema), columns)
