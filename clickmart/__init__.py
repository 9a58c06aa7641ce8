"""clickmart: product analytics and A/B testing on PySpark.

Operators are plain functions from DataFrames to DataFrames, grouped by concern:

- ``clickmart.sources``   reading, writing and ingesting the clickstream tables
- ``clickmart.functions`` column expressions: identity, calendar, hashing, statistics
- ``clickmart.operators`` staging, marts, experiment evaluation, planning, KPIs, quality
- ``clickmart.streaming`` Structured Streaming loaders and live counters
- ``clickmart.plans``     end-to-end jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
