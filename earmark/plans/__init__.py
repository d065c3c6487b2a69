"""Batch jobs.

Each query is a function of ``(spark, source, scope)`` that returns a DataFrame. Queries that can be expressed
in plain SQL have a ``.sql`` file of the same name alongside them, and the tests compare the two results.
"""
