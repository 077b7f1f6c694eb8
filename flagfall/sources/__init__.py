"""Data sources and sinks: CSV files, topics, tables and intermediate files."""
