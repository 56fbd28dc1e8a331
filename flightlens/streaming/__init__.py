"""Structured Streaming versions of the staging jobs and the running month totals."""
