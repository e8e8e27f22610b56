"""Readers and writers for tables, databases, text, saved REST responses and exports."""
