"""Registered queries and end-to-end jobs.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns a lazy DataFrame.  Queries with
an exact answer have an equivalent SQL text (``<query>.sql`` beside this
package) written for DuckDB over the same tables.
"""
