"""Named queries over a folder of telemetry tables: each takes ``(spark, folder)`` and returns a DataFrame.

``tables`` lists the folder's tables. Queries that write data use a new location under
``spark.checkpoint.dir`` and never modify their input. Each query module has a companion ``<module>_sql``
with the DuckDB reference SQL that the tests compare against.
"""
