"""Readers and writers: raw tables, Parquet and CSV files, the versioned warehouse."""
