"""Column functions for parsing raw trip strings.

All use built-in Spark expressions. They return null for unparseable values instead of failing the
job, and do not depend on the session's time zone or ANSI mode.
"""
