"""Column statistics: distinct counts, exact or approximate, and NULL counts.

The approximate form keeps one HyperLogLog sketch per column, with
no shuffle of values; the exact form is Spark's multi-distinct aggregate,
which combines each column's values map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sketches have 2 to this power cells: a relative standard error of about 0.8 %.
SKETCH_PRECISION = 14


def _long_form(wide: DataFrame, columns: Sequence[str], fields: Sequence[str]) -> DataFrame:
    rows = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{f}_{i}").alias(f) for f in fields])
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def approx_cardinality(df: DataFrame, columns: Sequence[str] | None = None, precision: int = SKETCH_PRECISION) -> DataFrame:
    """(column_name, approx_distinct): an estimate of each column's distinct non-NULL values.

    Values are sketched by a 64-bit hash of their typed value, so text
    compares exactly, timestamps by instant and doubles by value, with -0.0
    and 0.0 one value. Each column has one sketch, and only the
    sketches, a few kilobytes each, are shuffled.
    """
    columns = list(columns or df.columns)

    def distinct(c: str):
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        values = F.when(F.col(c).isNotNull(), F.xxhash64(col))
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(values, precision)), F.lit(0)).cast("long")

    wide = df.agg(*[distinct(c).alias(f"approx_distinct_{i}") for i, c in enumerate(columns)])
    return _long_form(wide, columns, ["approx_distinct"])


def exact_cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n_distinct, n_null) for each column."""
    columns = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count_distinct(c).alias(f"n_distinct_{i}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_null_{i}"))
    return _long_form(df.agg(*aggs), columns, ["n_distinct", "n_null"])
