"""I/O for source tables, extracts, stored tables and scratch storage."""
