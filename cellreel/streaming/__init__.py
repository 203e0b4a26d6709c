"""Structured Streaming jobs that keep tables up to date as files arrive.

Each job has a function that starts a query on any stream with the required columns. A ``stream_*``
function runs that query over the contents of a data directory and returns the resulting table.
"""
