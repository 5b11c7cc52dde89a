"""CSV tables, folders of prediction files, and unions by column name."""

from __future__ import annotations

import os

from riskforge.operators.table import union_by_name
from riskforge.sources.tables import read_csv


def test_csv_with_quotes_and_missing_values(spark, scratch):
    path = os.path.join(scratch, "a.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write('id,name,amount\n1,"Sofa, ""blue""",2.5\n2,,\n')
    want = [(1, 'Sofa, "blue"', 2.5), (2, None, None)]
    assert [tuple(r) for r in read_csv(spark, path, "id int, name string, amount double").collect()] == want
    assert [tuple(r) for r in read_csv(spark, path).collect()] == want


def test_union_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([("y", 2)], "b string, id int")
    assert {tuple(r) for r in union_by_name(a, b).collect()} == {(1, "x", None), (2, None, "y")}
