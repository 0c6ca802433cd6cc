"""Streaming and incremental maintenance of the daily tables."""
