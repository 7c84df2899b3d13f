"""Readers and writers: the Parquet table bundle, CSV in and out, typed ingest."""
