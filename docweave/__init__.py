"""docweave: batch question answering over document collections on Apache Spark.

Packages: `sources` (file scans and stage tables), `operators` (DataFrame
operators), `plans` (composed pipelines), `streaming` (Structured Streaming
jobs), `jobs` (jobs over a folder of input tables) and `functions` (column
expressions).
"""

__version__ = "0.1.0"
