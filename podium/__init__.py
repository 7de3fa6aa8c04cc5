"""podium: Spark-native athlete statistics pipelines.

Batch lake (landing CSV -> bronze -> silver -> gold) and a Structured
Streaming enrichment job share one set of DataFrame transforms: measurement
validation, medal normalisation, text cleaning, deduplication, the
result/bio pairing and exact rounded group averages.
"""
