"""Readers and writers: raw tables, CSV and text files, archives and partitioned outputs."""
