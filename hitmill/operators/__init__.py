"""Reusable DataFrame operators shared by the analyses.

Each operator tolerates data skew, where one host, page or file accounts for a large share of rows.
"""
