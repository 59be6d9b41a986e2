"""The star schema and the tables derived from it."""
