"""Structured Streaming versions of ingest and running totals.

Every job reads an input table as a file stream, keeps its progress and
state in a checkpoint folder, and writes an append-only result log, so a
restart from the checkpoint neither loses nor repeats rows.  A *view*
function turns the log into the current result table.
"""
