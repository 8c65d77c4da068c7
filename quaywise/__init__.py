"""quaywise: warehouse ETL on Apache Spark.

Typed ingestion of JSON and delimited files, star-schema builders with
gap-free surrogate keys, keyed upserts, table constraint checks and safe table
replacement, all expressed as DataFrame plans so that Catalyst and adaptive
query execution choose the physical strategy.
"""

__version__ = "0.1.0"
