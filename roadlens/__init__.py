"""roadlens: road-collision analytics on Apache Spark.

The library turns raw crash-history exports, a live crash feed, congestion
responses, segment speed readings and camera violation counts into cleaned
features, profiles, an injury-risk model and per-street reports. Every job is
a DataFrame plan: sources at the edges (``roadlens.sources``), column
expressions (``roadlens.functions``), DataFrame-to-DataFrame operators
(``roadlens.operators``), Structured Streaming jobs (``roadlens.streaming``)
and end-to-end jobs over a folder of tables (``roadlens.plans``).
"""

__version__ = "0.1.0"
