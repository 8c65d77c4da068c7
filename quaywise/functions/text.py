"""Text forms of values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that force an array element into double quotes in the brace form.
_NEEDS_QUOTES = r'[ ,"{}\\]'


def array_to_text(a: Column | str) -> Column:
    """Render an array of strings in brace form, e.g. ``{Trailers,"Deleted Scenes"}``.

    Elements keep their stored order. An element holding a space, comma, quote,
    brace or backslash is wrapped in double quotes, with quotes and backslashes
    inside it escaped by a backslash; an empty element is written ``""`` and a
    NULL element ``NULL``. An empty array gives ``{}`` and NULL stays NULL.
    """
    a = F.col(a) if isinstance(a, str) else a

    def element(x: Column) -> Column:
        escaped = F.regexp_replace(x, r'(["\\])', r'\\$1')
        return (
            F.when(x.isNull(), F.lit("NULL"))
            .when((x == "") | x.rlike(_NEEDS_QUOTES), F.concat(F.lit('"'), escaped, F.lit('"')))
            .otherwise(x)
        )

    return F.when(a.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("{"), F.array_join(F.transform(a, element), ","), F.lit("}"))
    )


def trim_trailing_spaces(s: Column | str) -> Column:
    """Remove trailing spaces, as fixed-width character columns need."""
    s = F.col(s) if isinstance(s, str) else s
    return F.rtrim(s)
