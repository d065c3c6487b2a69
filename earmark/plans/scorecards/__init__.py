"""Stakeholder summaries of the commitment report. Duplicate report rows are counted as is."""
