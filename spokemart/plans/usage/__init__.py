"""Demand and availability over time, from the live status polls."""
