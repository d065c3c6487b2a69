"""Data quality checks on the source data, and diagnostics of how the reports interpret it."""
