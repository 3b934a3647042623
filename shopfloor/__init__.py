"""shopfloor: retail data jobs on Spark.

Reports, integrity checks, stock-consuming sale processing, shift auditing
and inventory snapshots over a retail schema of products, warehouses,
stores, cash registers, people and invoices, expressed as DataFrame and
Structured Streaming plans.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
