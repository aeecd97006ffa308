"""Each job's DataFrame plan against the plain-SQL statement kept beside it."""

from __future__ import annotations

import pytest

from barflow.plans import candles
from compare import assert_same

ORDERED = {"candle_chart_hot_symbol", "candle_chart_other_symbols"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (candles.candle_chart_hot_symbol, candles.CANDLE_CHART_HOT_SYMBOL_SQL),
        (candles.candle_chart_other_symbols, candles.CANDLE_CHART_OTHER_SYMBOLS_SQL),
    ],
)
def test_chart_series_in_time_order(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), sql, folder, ordered=True)
