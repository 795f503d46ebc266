"""Spark pipelines that turn bike-share JSON snapshots and live polls into a validated data mart."""

__version__ = "0.2.0"
