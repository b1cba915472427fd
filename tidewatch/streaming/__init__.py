"""Structured Streaming forms of ingest, hourly summary, alerts and correlations.

Each job reads landed files with a declared schema, keeps its progress and
state in a checkpoint folder, and writes every micro-batch to its own folder
(``_batch=<id>``, replaced if the batch is re-run), so a stop and restart
neither loses nor repeats rows.
"""
