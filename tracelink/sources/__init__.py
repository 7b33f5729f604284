"""Readers and writers: Parquet tables, the case topic and its file stand-in."""
