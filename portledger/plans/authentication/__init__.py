"""RADIUS authentication reports: outcomes, individual attempts, errors and identities."""
