"""Load jobs that keep stored tables up to date. Each can be safely restarted after an interruption at any point.

Jobs write under ``output``, or to a scratch directory if it is not set.
"""
