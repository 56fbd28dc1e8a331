"""Runnable jobs: each takes a session and the folder holding the raw tables.

These functions wire the readers in :mod:`flightlens.sources` to the operators and
return the job's result as a DataFrame (or write it, for the load jobs).
"""
