"""strata: a Spark-native document lakehouse and retrieval engine.

Landing files become a raw layer, cleaned and deduplicated silver documents, and
500-character gold chunks; chunks are embedded, indexed in snapshots and searched or
summarised through whole tables of requests. Every step is a DataFrame transformation
that runs on Spark.
"""

__version__ = "0.1.0"
