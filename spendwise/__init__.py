"""Spark-native analytics for mobile-app advertising operations.

The package turns landed API responses (ad spend, ad earnings, analytics
and catalog pages) into typed tables, keeps them current with keyed
upserts and dated snapshots, and computes the reports, rule decisions and
plans an ad-operations team works from. Every operator is a function of
DataFrames; only :mod:`spendwise.sinks` and :mod:`spendwise.streaming`
write anything.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
