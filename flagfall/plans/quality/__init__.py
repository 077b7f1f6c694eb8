"""Data quality checks for the completeness, timeliness and validity of bronze rows."""
