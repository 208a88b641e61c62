"""Structured Streaming services for the status job and related jobs.

Each ``start_*`` function takes streaming DataFrames and returns the running query. Extra keyword
arguments configure its trigger, such as ``availableNow=True`` or ``processingTime="5 minutes"``. Calling it
again after the query stops resumes from the checkpoint. No service uses a watermark, because sponsor
records can arrive months late and must still be processed.
"""
