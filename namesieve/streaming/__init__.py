"""Structured Streaming jobs over name entries arriving as Parquet files."""
