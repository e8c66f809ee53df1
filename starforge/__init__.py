"""starforge: build and incrementally maintain a retail sales star schema on Spark.

Sub-packages:
    sources    reading and writing Parquet tables, atomic snapshots, landing files
    functions  column expressions (SKU prefix, unit price, dates, name normalisation)
    operators  reusable DataFrame operators (contract checks, versions, keys, upserts)
    plans      the batch jobs and reports
    streaming  Structured Streaming jobs over bronze
"""

__version__ = "0.1.0"
