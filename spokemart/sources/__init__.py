"""Readers for Parquet tables, folders of JSON files and relational databases."""
