"""Readers for text files, CSV files, catalog tables and the lake's Parquet tables."""
