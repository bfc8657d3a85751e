"""storeflow: Spark jobs for an electronics-retail workload.

Sales and price-spread reports, CSV and text ingestion, text statistics,
person-record sorting, licence-plate checks, an overdraft-safe account
ledger in batch and streaming form, keyed event publishing and consumption,
table profiling and synthetic order generation. Every operator is a function
over Spark DataFrames; Catalyst plans it and executors run it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
