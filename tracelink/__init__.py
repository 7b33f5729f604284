"""Contact-tracing analytics on Spark.

Ingests and validates case records, keeps them in an append-only registry,
feeds new cases into a stream, and matches them against a directed contact
graph to find each case's contacts and hop distances.  Every operator is a
DataFrame -> DataFrame function, so the same logic serves batch jobs and
Structured Streaming jobs.
"""

__all__ = ["schema", "session"]
