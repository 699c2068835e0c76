"""stocksense: retail central-stock analytics on PySpark.

Projects available-to-promise (ATP) stock per article, store and day; keeps
live customer reservations in step with the e-commerce order stream;
replicates ERP change streams into keyed tables with history; and builds
postal address masters from national fixed-width street files.

Everything is expressed with DataFrames, built-in SQL functions and
Structured Streaming, so Catalyst and AQE choose the physical plan.
"""

__version__ = "0.1.0"
