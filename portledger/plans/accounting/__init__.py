"""RADIUS accounting: sessions, message counts, licenses and traffic."""
