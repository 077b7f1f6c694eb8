"""Batch jobs and reports, grouped by the data they process.

Each module defines its core logic as functions over DataFrames and tables, followed by
`(spark, data_dir)` entry points that run it on a dataset folder (see `flagfall.sources.datasets`).
"""
