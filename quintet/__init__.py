"""quintet: sales analytics for a network-equipment vendor selling in five countries.

The library cleans the raw sales export, exchange-rate API responses, economic
indicator observations and country/currency catalogues, and answers revenue,
margin, discount and portfolio questions over the cleaned tables. Every job is a
lazy Spark DataFrame transformation; jobs that persist tables write them under a
folder the caller names (by default the session's ``spark.checkpoint.dir``).
"""

__all__ = ["contracts", "functions", "operators", "plans", "queries", "sources", "streaming"]
