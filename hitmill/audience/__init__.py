"""Audience analytics: host activity, retention, churn and reactivation.

A host is active on each log date for which it has a line with a valid timestamp. All queries first
aggregate to one row per host and date or week, so even the busiest host contributes at most one
row per period.
"""
