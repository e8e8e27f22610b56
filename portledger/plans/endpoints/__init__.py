"""Endpoint reports: addresses, vendors, profiles and activity."""
