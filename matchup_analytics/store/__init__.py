"""Parquet tables with primary keys and atomic writes."""
