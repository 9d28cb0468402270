"""Data quality checks for log and catalog issues that make the reports unreliable."""
