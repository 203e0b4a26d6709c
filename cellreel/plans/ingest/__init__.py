"""Ingestion of input files into tables: audits, loads, merges and incremental refreshes."""
