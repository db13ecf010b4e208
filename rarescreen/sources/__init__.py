"""Readers and writers for CSV files, Parquet tables, catalog tables and fitted models."""
