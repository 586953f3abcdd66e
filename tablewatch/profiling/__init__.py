"""Profiling for file-backed tables, which have no statistics view, so they can be monitored like any other table."""
