"""Administrator audit reports: logins, configuration changes and API calls."""
