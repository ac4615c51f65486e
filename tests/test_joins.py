"""Joins that decide by row count which side moves."""

from __future__ import annotations

import pytest

from salesmart.operators.joins import number_rows


@pytest.mark.parametrize("most", [0, 100])
def test_number_rows_agrees_with_a_join_on_the_columns(spark, monkeypatch, most):
    monkeypatch.setattr("salesmart.operators.joins.HELD_ROWS", most)
    table = spark.createDataFrame([(1, "a", "b"), (2, "ab", ""), (3, "a", "B")], "n long, x string, y string")
    rows = spark.createDataFrame([(10, "a", "b"), (11, "a", "b"), (12, "ab", ""), (13, "a", None), (14, "ab", None),
                                  (15, "c", "b")], "id long, x string, y string")
    assert sorted(map(tuple, number_rows(rows, table, ["x", "y"], "n").collect())) == [(10, 1), (11, 1), (12, 2)]


def test_number_rows_keeps_a_repeated_description(spark):
    table = spark.createDataFrame([(1, "a"), (2, "a")], "n long, x string")
    rows = spark.createDataFrame([(10, "a")], "id long, x string")
    assert sorted(map(tuple, number_rows(rows, table, ["x"], "n").collect())) == [(10, 1), (10, 2)]
