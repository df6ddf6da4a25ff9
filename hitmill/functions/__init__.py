"""Column expressions for log lines, timestamps, hosts, paths and numbers.

All are composed of built-in Spark expressions. They never raise on malformed input and do not
depend on the session time zone or ANSI mode.
"""
