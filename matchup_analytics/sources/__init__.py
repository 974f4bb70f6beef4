"""Readers for Parquet inputs, landing zone files, and their JSON and CSV payloads."""
