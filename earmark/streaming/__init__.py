"""Structured Streaming jobs.

Each job takes a warehouse in which some tables are streams, and an ``output`` folder. It processes
all available data and returns its stored result. The checkpoint is kept in the same folder, so rerunning
the job after new data arrives or after a crash resumes without losing or duplicating rows.

The ``stream_*`` queries replay stored source tables through a job to show its output for that
historical data. ``live`` runs the same jobs on landing folders.
"""
