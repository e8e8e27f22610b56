"""Models trained on the logs: profile classification, failure risk, CPU forecasting and anomaly detection."""
