"""Structured Streaming jobs over arriving export files and product change files.

Each stream keeps its progress in a checkpoint folder; writes into versioned
tables go through `foreachBatch` and record the stream name and batch id in
the table's history, so a batch replayed after a stop adds nothing twice.
"""
