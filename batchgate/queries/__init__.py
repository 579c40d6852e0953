"""Predefined queries over a folder of Parquet tables containing the store and its pending batches.

Each query takes a SparkSession and that folder, and returns a DataFrame. Input tables are never modified.
Queries that ingest, repair or export are dry runs: they execute the real job from ``batchgate.plans`` in a
scratch directory initialized from the input tables, and return the output read back from there.
"""
