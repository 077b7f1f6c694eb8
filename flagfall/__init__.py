"""A taxi-trip lakehouse on PySpark.

CSV exports are cleaned, replayed to a topic, streamed into a raw ("bronze") table, refined into
typed ("silver") trips, and used to build reports.
"""

__version__ = "0.1.0"
