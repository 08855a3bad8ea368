"""Structured Streaming jobs that continuously update a table, or append each day once it is finalized.

Continuously updated tables accept arbitrarily late data, so a completed stream matches the batch result, but state
grows with the number of keys. :mod:`ceteris.streaming.closed_days` limits the allowed lateness instead, which keeps
its state bounded. Sinks are idempotent, so replaying a batch after a failure is safe.
"""
