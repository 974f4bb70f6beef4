"""Ingestion of landed source data, submitted results and price feeds into the stored tables."""
