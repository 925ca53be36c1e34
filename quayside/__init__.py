"""quayside: an operational data store for an online shop, built on Spark.

Change feeds from the shop database are validated row by row, enriched, and
folded into keyed current-state ("clean") tables, while rejected images are
quarantined with a reason. Views and dashboard queries are computed on top of
those tables; message-topic operators, audits and stream jobs complete the set.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming.
"""

__all__ = ["session", "entities"]
