"""Structured Streaming jobs: relay, replication, keyed merges, write-back and feed monitoring.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch so that replaying it (after a crash between the write and the
progress record) leaves the same result.
"""
