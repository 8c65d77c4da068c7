import os

import pytest


def _pipe_file(spark, folder):
    # Made-up names for the test: separators, quotes, backslashes and stray spaces.
    rows = [("ANN", "LEE"), (" Bo ", 'O"Neil'), ("Cy|Di", "back\\slash"), ("Zoë", "Smith, Jr")]
    df = spark.createDataFrame(rows, "FirstName string, LastName string")
    (df.coalesce(1).write.option("header", "true").option("sep", "|").option("quote", '"')
     .option("escape", "\\").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(f"{folder}/nested/part"))
    return sorted(rows)


def test_map_columns_casts_and_truncates(spark):
    from quaywise.operators.select import map_columns, project_by_position
    df = spark.createDataFrame([("Annabelle", "42", "x")], "a string, b string, c string")
    out = map_columns(df, [("b", "age", "int"), ("a", "name", "string")], max_lengths={"name": 4})
    assert out.columns == ["age", "name"] and [tuple(r) for r in out.collect()] == [(42, "Anna")]
    picked = project_by_position(df, [2, 0], ["third", "first"])
    assert [tuple(r) for r in picked.collect()] == [("x", "Annabelle")]
