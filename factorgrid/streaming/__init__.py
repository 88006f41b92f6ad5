"""Incremental loaders built on Structured Streaming.

Every micro-batch becomes a Parquet folder of its own, and the current rows are
worked out when the folders are read, by the same rules as in a batch load.
"""
