"""Spark analytics for network-access logs and inventories."""

__version__ = "0.1.0"
