"""adlens: mobile ad-log analytics and audience profiling on Apache Spark.

The package turns raw comma-separated bid-request logs into a typed table,
reports request and bid funnels, maps coordinates to business districts
through geohash cells, tags events into weighted user profiles and resolves
device identifiers into persons with connected components.  Every operator
is a DataFrame -> DataFrame function that Catalyst plans and Spark runs.
"""

__version__ = "0.1.0"
