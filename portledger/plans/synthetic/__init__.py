"""Synthetic MAC addresses, endpoints, users and assets for testing an appliance at scale.

Each row has a 1-based row number `n`, and every value is a deterministic function of `n` and the seed. Tasks need
no coordination, and the same seed produces the same table on any cluster.
"""
