"""Readers and writers for CSV files, Parquet tables, JSON documents and relational databases."""
