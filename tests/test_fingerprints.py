"""Row fingerprints: equal for equal rows only, wherever NULLs and array bounds stand."""

from __future__ import annotations

import itertools

import pytest

from ltvcurves.functions.fingerprints import row_fingerprint
from ltvcurves.operators.scoring import conflicting_ids, unique_rows

SCHEMA = "id int, a double, b double, x array<double>, y array<double>"
DIFFERENT = [(1.0, None, [], None), (None, 1.0, [], None), (None, None, None, None), (None, None, None, []), (None, None, [], None),
             (None, None, [1.0, None], []), (None, None, [None, 1.0], []), (None, None, [1.0], []), (None, None, [1.0], [2.0, 3.0]),
             (None, None, [1.0, 2.0], [3.0]), (None, None, [None], []), (None, None, [], [None]), (0.0, float("nan"), [], [])]


def test_different_rows_differ(spark):
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(DIFFERENT)], SCHEMA)
    assert rows.select(row_fingerprint(rows, ["a", "b", "x", "y"])).distinct().count() == len(DIFFERENT)


def test_ids_with_different_rows_are_left_out(spark):
    pairs = list(itertools.combinations(DIFFERENT, 2))
    rows = spark.createDataFrame([(i, *row) for i, pair in enumerate(pairs) for row in pair] + [(-1 - i, *row) for i, row in enumerate(DIFFERENT * 2)]
                                 + [(-99, -0.0, 1.0, [0.0], []), (-99, 0.0, 1.0, [-0.0], [])], SCHEMA)
    repeated = rows.union(rows.where("id < 0"))
    assert {r["id"] for r in unique_rows(repeated, id_col="id").collect()} == {-99, *range(-2 * len(DIFFERENT), 0)}
    assert {tuple(r) for r in conflicting_ids(repeated, id_col="id").collect()} == {(i, 2) for i in range(len(pairs))}


def test_nested_values_are_refused(spark):
    rows = spark.sql("SELECT 1 AS id, struct(1 AS a) AS s")
    with pytest.raises(TypeError, match="nested"):
        row_fingerprint(rows, ["s"])
