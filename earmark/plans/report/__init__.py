"""Transformations that build the commitment report and the commitment error report."""
