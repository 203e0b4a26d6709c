"""Readers and writers for stored tables, raw text files, job outputs and persisted state."""
