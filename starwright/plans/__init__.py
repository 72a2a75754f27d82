"""Batch jobs on the movie warehouse.

Every job takes a session and the folder of exports, and returns a DataFrame. A job that writes also takes its
destination; without one it writes to scratch space that lasts as long as the application.
"""
