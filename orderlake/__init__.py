"""orderlake: a Spark-native warehouse for marketplace order data.

Raw order, buyer, item, payment, review and product feeds are landed as
date-partitioned operational tables, refined into an order-level detail
table and daily summaries, and served as revenue trends, buyer RFM segments,
category Pareto rankings and per-state delivery measures.  Profiling,
quality checks and reconciliation run as Spark jobs next to the builds.

Every transformation is a function from DataFrames to DataFrames, so
Catalyst plans the whole refresh and the same code runs on a laptop or a
cluster.
"""

__all__ = ["session", "schemas"]
