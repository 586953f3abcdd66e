"""Readers and writers. All of the library's I/O goes through this package."""
