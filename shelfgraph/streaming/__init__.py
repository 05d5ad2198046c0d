"""Incremental versions of the load and basket jobs over arriving files."""
