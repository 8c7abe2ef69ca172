"""Readers for Parquet datasets, delivered files and relational databases."""
