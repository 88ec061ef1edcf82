"""Emergency response analytics on Spark.

Builds zone-enriched tables, response time reports and response time models from
dispatch, crash and weather exports. See `sirengrid.jobs` for the available jobs.
"""

__version__ = "0.1.0"
