"""Helpers for building small warehouses and comparing results."""
