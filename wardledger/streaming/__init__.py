"""Structured Streaming jobs that update tables incrementally as records arrive.

Each ``start_...`` function takes streaming DataFrames and a checkpoint folder and returns the running query. A query
restarted from the same checkpoint resumes without losing or duplicating rows. Sites send records months late, so
no job drops rows based on event time.
"""
