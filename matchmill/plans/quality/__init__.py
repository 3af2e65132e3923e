"""Data quality checks for completeness and validity of the collected data."""
