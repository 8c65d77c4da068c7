"""File manifests."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per visible, non-empty file below ``root``: relative path and size.

    Names starting with ``.`` or ``_`` are hidden, whether files or folders. Only
    the path and length columns are selected, so file contents are never read.
    A relative ``root`` is found again in the absolute paths that Spark lists.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .load(root).select("path", "length"))
    base = root.rstrip("/").removeprefix("./")
    base_no_scheme = F.regexp_replace(F.lit(base), _SCHEME, "")
    path_no_scheme = F.regexp_replace("path", _SCHEME, "")
    start = "locate(concat('/', b, '/'), p) + 1" if not base_is_absolute(base) else "1"
    rel = F.expr(f"substring(p, {start} + length(b) + 1)")
    return (listed.where(F.col("length") > 0)
            .select(path_no_scheme.alias("p"), base_no_scheme.alias("b"), "length")
            .select(rel.alias("relative_path"), F.col("length").cast("long").alias("size_bytes"))
            .where(~F.col("relative_path").rlike(r"(^|/)[._]")))


def base_is_absolute(path: str) -> bool:
    """Whether a path starts at a root or names a file system."""
    return path.startswith("/") or re.match(_SCHEME, path) is not None
