"""Readers and writers for text formats, Parquet tables and incrementally updated tables."""
