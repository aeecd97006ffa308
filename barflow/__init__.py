"""barflow: one-minute price bars from history files and change streams to
keyed, partitioned serving tables, candle measures and data-quality checks,
as DataFrame jobs on Spark."""
