"""Structured Streaming jobs that incrementally update tables from dumps and edits.

Edits can arrive days late and files can arrive out of order, so no job relies on a watermark to
decide which records to include. Run stateful jobs with Spark's RocksDB state store.
"""
