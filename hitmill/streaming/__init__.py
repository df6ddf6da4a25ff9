"""Structured Streaming jobs that incrementally update tables as log lines arrive.

By default, late data is never dropped. Results do not depend on arrival order, micro-batch
boundaries or restarts.
"""
