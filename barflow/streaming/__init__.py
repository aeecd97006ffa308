"""Structured Streaming jobs: the upsert stream and live candles, the history backfill, the topic mirror."""
