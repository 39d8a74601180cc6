"""Structured Streaming jobs over the landing feeds.

Each job reads a feed's files as a stream (one or more files per trigger),
keeps its progress in a checkpoint folder, and writes every micro-batch
idempotently (a batch replayed after a failure rewrites the same folder), so
a stopped job restarts from its checkpoint without losing or repeating rows.
"""
