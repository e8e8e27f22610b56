"""Asset inventory loading, reconciliation, and endpoint and account provisioning."""
