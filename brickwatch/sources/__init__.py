"""Readers and writers for CSV deliveries, listing pages, Parquet tables and databases."""
