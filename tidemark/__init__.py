"""tidemark: liquidity analytics over many independent economic timelines on Spark.

Layers:
  sources    read stored tables and decode landed provider replies
  functions  column-level helpers (numbers, periods, units)
  operators  DataFrame -> DataFrame building blocks (store, align, rolling, regimes)
  plans      end-to-end jobs and the (spark, tables_dir) query entry points
  streaming  Structured Streaming ingest and running statistics
"""

__version__ = "0.1.0"
