"""Ingest raw files and records into the keyed base tables `networks` and `stations`."""
