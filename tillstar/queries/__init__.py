"""Job entry points that take ``(spark, folder)``, run against an export and return a DataFrame.

Jobs that write use a working copy in scratch space and read their results back from it, so all of
them are safe to run on real data. Each module has a ``<module>_sql`` counterpart with independent
DuckDB reference queries, which the tests compare against the Spark results.
"""
