"""Analyses of commitment windows (one row per current commitment) and their matching sales."""
