"""Approximate column statistics stay within 5 % of the exact counts."""

from __future__ import annotations

import pytest

from barflow.plans import serving


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_distinct_counts_are_close(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = {r.column_name: r.n_distinct for r in serving.column_cardinality_exact(spark, folder).collect()}
    approx = {r.column_name: r.approx_distinct for r in serving.column_cardinality_approx(spark, folder).collect()}
    assert set(approx) == set(exact)
    for column, n in exact.items():
        if n <= 1:
            assert approx[column] == n, column
        else:
            assert abs(approx[column] - n) <= 0.05 * n, (column, approx[column], n)


def test_empty_table_reports_every_column_as_zero(spark, data_root):
    from barflow.operators.profile import approx_cardinality

    empty = spark.read.parquet(f"{data_root}/sf0.01/serving_bars.parquet").limit(0)
    got = {r.column_name: r.approx_distinct for r in approx_cardinality(empty).collect()}
    assert got == {c: 0 for c in empty.columns}
