"""A sales-operations mart for an online marketplace, built on PySpark.

``sources`` reads and writes tables, ``functions`` provides column expressions and ``operators``
provides reusable DataFrame transformations. ``plans``, ``streaming`` and ``models`` combine them
into jobs and reports, each of which takes a SparkSession and a data directory.
"""

__version__ = "0.1.0"
