"""coinstream: a Spark-native crypto market-data pipeline.

Raw market snapshots (JSON envelopes on a message topic or in a document lake)
are parsed and conformed into a typed price table, gaps are detected and
repaired from landed price history, and dashboard, alert and quality queries
run over the stored tables. Every job is a DataFrame plan (batch or Structured
Streaming) so that Catalyst and the cluster do the heavy lifting.
"""

__version__ = "0.1.0"
