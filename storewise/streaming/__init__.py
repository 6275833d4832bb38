"""Structured Streaming jobs over the raw export logs.

Each job reads an export as a stream (a landing folder where loads arrive in
ascending ``_batch_id`` order), keeps its progress in a checkpoint folder and its
results in output tables that survive restarts.  Every job can run continuously or
with ``availableNow`` to catch up and stop.
"""
