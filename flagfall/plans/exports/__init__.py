"""Validate raw CSV exports, normalize their headers and load them into bronze."""
