"""Readers and writers: Parquet tables, delimited export lines and text sinks."""
