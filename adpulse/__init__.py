"""adpulse: marketing-spend analytics on Spark.

Lands ad-account exports into date-partitioned history tables, builds the
dense day-over-day cost and cost-per-click tables, flags changes beyond a
threshold, computes run-rate budget ratios, flattens ad-library result pages
into an ads table, and renders reports and chat payloads into an outbox table.
Every job is a chain of DataFrame operations that Catalyst plans and Spark
distributes; no Python UDF runs in a hot path.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
