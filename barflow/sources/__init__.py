"""Readers and writers at the edges: tables, history files, the topic, JDBC, the serving table."""
