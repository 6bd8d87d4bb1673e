"""Readers and writers for edge files, round directories, line archives and Parquet tables."""
