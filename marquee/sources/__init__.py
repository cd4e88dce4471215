"""Readers and writers: catalogue tables, CSV and Parquet files, delivery lines."""
