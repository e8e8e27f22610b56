"""Health metrics for the appliance nodes."""
