"""tidemark: keep an analytical replica in step with a changing operational table, on Spark.

The package is organised by what the code touches:

* ``tidemark.spec``       table descriptions (schema, key, cursor columns, defaults, foreign keys)
* ``tidemark.functions``  column expressions shared by the operators
* ``tidemark.sources``    readers and writers: Parquet tables, JDBC, CSV text
* ``tidemark.operators``  DataFrame -> DataFrame transformations (lanes, versions, integrity, drift)
* ``tidemark.plans``      multi-step jobs that write: backfill, incremental sync, compaction
* ``tidemark.streaming``  Structured Streaming jobs over the landed change feed
* ``tidemark.jobs``       ready-made jobs of the form ``job(spark, tables_dir) -> DataFrame``
"""

__version__ = "0.1.0"
