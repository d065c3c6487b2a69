"""Predictive models. Each model trains on rows before a cutoff date and scores those after it, so its
output includes a backtest.
"""
