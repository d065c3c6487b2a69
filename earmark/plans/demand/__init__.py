"""Demand analysis per material, including materials with no commitments."""
