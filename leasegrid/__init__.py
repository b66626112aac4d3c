"""leasegrid: rental-listing extraction, loading and rent-history analytics on Spark.

Fetched page snapshots and raw crawl records are DataFrames; extraction,
conforming, set-based loads and history analytics are DataFrame jobs.
"""

__version__ = "0.1.0"
