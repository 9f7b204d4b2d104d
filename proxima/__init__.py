"""proxima: exact and approximate closest-pair search over integer vectors on Spark.

The library turns tables of integer vectors ("points") into the k closest pairs
per collection, nearest neighbours, similarity joins and the bucketed
random-projection layout of the classic two-stage top-k job, together with the
loading, validation, change-feed and time-series jobs that feed it.

Subpackages:

- ``sources``: table and text readers, JSON-lines sinks.
- ``functions``: column expressions (grammar, distances, hashing, text).
- ``operators``: table-level jobs over DataFrames.
- ``plans``: end-to-end jobs that read a folder of tables and return a result.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
