"""Queries over the message log: its contents, missing records and data recovery."""
