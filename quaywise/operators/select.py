"""Projection helpers that are more than one built-in call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_by_position(df: DataFrame, positions: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Keep the columns at ``positions`` (0-based) and name them ``names``."""
    return df.select(*[F.col(f"`{df.columns[i]}`") for i in positions]).toDF(*names)


def map_columns(df: DataFrame, mappings: Sequence[tuple[str, str, str]],
                max_lengths: dict[str, int] | None = None) -> DataFrame:
    """Map source to sink columns: ``(source, sink, sink type)`` in sink order.

    Text bound for a column of limited length is cut to that many characters
    when ``max_lengths`` names the sink column (truncation allowed). A boolean is
    refused where a number is declared, instead of becoming 0 or 1.
    """
    kinds = dict(df.dtypes)
    out = []
    for src, dst, kind in mappings:
        if kinds.get(src) == "boolean" and kind.lower() not in ("boolean", "string"):
            raise ValueError(f"column {src} is boolean and cannot become {kind}")
        c = F.col(f"`{src}`").cast(kind)
        if max_lengths and dst in max_lengths:
            c = F.substring(c, 1, max_lengths[dst])
        out.append(c.alias(dst))
    return df.select(*out)
