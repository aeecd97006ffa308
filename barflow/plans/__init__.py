"""Jobs of (spark, data_dir): each reads the tables under data_dir and returns a lazy DataFrame.

candles   chart measures, true candles, daily returns, the candle series
ticks     trades to deduplicated trades, OHLCV and VWAP bars, bar messages, reconciliation
history   CSV lines to feed rows, typed rows, rule checks, staging rows with ids
messages  decode, normalise, quarantine and inspect change messages
staging   staging reads to messages, ingest-time defaults, change capture, upserts
serving   filters, positions and reports over the serving table
table     the stored serving table: registration, batch upsert, lineage, change feed, extract
quality   checkpoint runs, the result store and run summaries
feeds     feed health: bad prints, late arrivals, change-stream lag
"""
