"""Ready-made jobs over a folder of tables.

Each job is ``job(spark, tables_dir) -> DataFrame``: it reads the tables it needs from
``tables_dir/<name>.parquet`` with their declared schemas, runs on Spark and returns its result.  Jobs
that write (syncs, rewrites, exports) write under the shared folder named by ``spark.checkpoint.dir``
and return what they read back.  Where plain SQL can state a job's result, the SQL sits beside the job
as a constant ending in ``_SQL``; it runs over views named after the tables.
"""
