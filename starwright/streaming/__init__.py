"""Structured Streaming jobs that incrementally update stored tables.

Each job processes the available data and returns, or keeps running when given a trigger interval. A job restarted with
the same destination resumes from its checkpoint.
"""
