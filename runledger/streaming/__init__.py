"""Structured Streaming jobs over run files as they land.

Each job reads landed run files with the fixed run schema and does its work in ``foreachBatch``,
writing only what a batch touches. Progress lives in the stream's checkpoint; every batch's
writes are idempotent (upserts by key, or state written under the batch id), so a batch replayed
after a failure or a restart leaves the same tables.
"""
