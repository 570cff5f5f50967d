"""adlens: mobile-advertising log analytics on Spark.

Ingest raw comma-separated ad logs into typed Parquet, report the request / bid /
impression / click / spend funnel by location, carrier, network, device, operating system
and app, and build daily weighted tag profiles per user. Every operator is a function
from DataFrames to DataFrames planned by Catalyst; the side tables (app dictionary, stop
words, geohash area cache) are joined, never looked up row by row.
"""

__version__ = "0.1.0"
