"""Readers and writers: the Parquet tables, uploaded event files and the stores."""
