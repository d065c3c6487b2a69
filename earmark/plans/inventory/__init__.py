"""Inventory planning based on commitments."""
