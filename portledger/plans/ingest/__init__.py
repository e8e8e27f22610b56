"""Ingestion into a data directory from a database, extracts or text files."""
