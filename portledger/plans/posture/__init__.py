"""Reports on posture assessments (workstation health checks)."""
