"""Retail graph construction, named queries and whole jobs."""
