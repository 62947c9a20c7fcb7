"""Structured Streaming versions of the ingest, clean and current-postings jobs.

Each stream reads new files of a stored table as they arrive and merges every
micro-batch into its output table, so that a batch replayed after a failure
leaves the same table.  Progress lives in each query's checkpoint folder.
"""
