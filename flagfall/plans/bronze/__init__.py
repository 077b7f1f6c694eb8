"""Queries and maintenance jobs for the bronze table."""
