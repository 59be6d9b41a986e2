"""Batch jobs and reports, grouped by subject area.

Each has an entry point that takes a SparkSession and a data directory (see
:class:`salesmart.sources.staging.Staging`) and returns a DataFrame. Those that write tables also
take ``out_dir``, the target warehouse, which defaults to a scratch warehouse.
"""
