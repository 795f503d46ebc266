"""Geospatial queries on stations: maps, neighbour search, clustering and routing."""
